"""Words, lines and their hashes for whole batches of texts, as numpy arrays.

An Arrow batch of texts is read as one array of UTF-8 bytes with an offset per
text, so finding words, hashing them and counting per text take a few array
operations instead of a Python loop over words. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes, so that the arrays
# made for a block stay small. A longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: For work that makes many arrays with a number per character or word: every Python worker
#: holds them at once, beside the memory of its executor.
SMALL_BLOCK_BYTES = BLOCK_BYTES // 4

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
#: Bytes that begin a character (all but UTF-8 continuation bytes).
FIRST_OF_CHARACTER = (_BYTES & 0xC0) != 0x80
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _LocalCache(dict):
    """Values that are cheaper to compute again than to send with a job."""

    def __reduce__(self):
        return _LocalCache, ()


_powers: dict[int, np.ndarray] = _LocalCache()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES[LOWER]


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class Spans:
    """Parts of texts: byte positions, and the index of each text's first part."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends = starts, ends
        self.offsets = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The index of the text that each part belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Block:
    """Consecutive texts of a batch as bytes; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, word_bytes: np.ndarray) -> Spans:
        """The longest runs of bytes that ``word_bytes`` marks, within each text."""
        return self.runs(word_bytes[self.data])

    def runs(self, inside: np.ndarray) -> Spans:
        """The longest runs of places where ``inside`` is true, within each text."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        begins, ends = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[begins], last[ends] = inside[begins], inside[ends]
        return Spans(np.flatnonzero(first), np.flatnonzero(last) + 1, self.offsets)

    def lines(self) -> Spans:
        """Each text split at line feeds; an empty last line of a text is left out."""
        if not len(self.data):
            return Spans(np.empty(0, np.int64), np.empty(0, np.int64), self.offsets)
        feeds = np.flatnonzero(self.data == 0x0A)
        filled = self.offsets[:-1] < self.offsets[1:]
        begins, ends = self.offsets[:-1][filled], self.offsets[1:][filled]
        starts = np.union1d(begins, np.setdiff1d(feeds + 1, self.offsets))
        return Spans(starts, np.union1d(np.setdiff1d(ends, feeds + 1), feeds), self.offsets)

    def hashes(self, spans: Spans, lower: bool = False, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of the bytes of each part, or its first ``most``, with A-Z as a-z if ``lower``."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[self.data]
        codes *= _power(_BASE, len(codes))
        np.cumsum(codes, out=total[1:])
        ends = spans.ends if most is None else np.minimum(spans.ends, spans.starts + most)
        value = total[ends] - total[spans.starts]
        value *= _power(_BASE_INVERSE, len(self.data) + 1)[spans.starts]
        return mix(value)

    def strings(self, spans: Spans, inside: np.ndarray) -> pa.LargeStringArray:
        """The parts that ``inside`` marks as strings, with A-Z as a-z."""
        ends = np.append(0, np.cumsum(spans.ends - spans.starts))
        return pa.LargeStringArray.from_buffers(
            len(spans), pa.py_buffer(ends), pa.py_buffer(LOWER[self.data[inside]]))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of an integer per byte, for each text."""
        return range_sums(values, self.offsets)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of integers between neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of every run of ``length`` words that stays within its text."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for step in range(length):
        value *= np.uint64(_BASE)
        value += hashes[step:step + n]
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    starts = np.flatnonzero(np.arange(length, n + length) <= ends)
    return starts, mix(value[starts])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a batch of texts into blocks of whole texts of about ``size`` bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield Block(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin])
        begin = end
    # What earlier batches took would stay with the process, also while it waits for other work:
    # memory of Arrow, and of numpy, which shares the system's allocator.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def by_block(texts: pa.Array, compute, names: list[str], size: int = BLOCK_BYTES) -> pa.StructArray:
    """Apply ``compute`` to each block of a batch; it returns an array per name, a value per text."""
    parts = [[pa.array(column) for column in compute(block)] for block in blocks(texts, size)]
    return pa.StructArray.from_arrays([pa.concat_arrays(column) for column in zip(*parts)], names=names)

"""Repeatable random draws from a hash of (seed, field, row).

``rand(seed)`` depends on how rows are split into partitions. A draw here is a
pure function of its seed, a field name and a row number, so generated data is
the same under any partitioning and on any cluster size. The hash is the first
15 hex digits (60 bits) of ``md5('<seed>:<field>:<row>')``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_draw(seed: int, field: str, row: Column) -> Column:
    """A non-negative 60-bit integer determined by seed, field and row."""
    key = F.concat(F.lit(f"{seed}:{field}:"), row.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def uniform_int(low: int, high: int, seed: int, field: str, row: Column) -> Column:
    """Uniform integer in ``[low, high]``, both ends included."""
    return F.lit(low).cast("bigint") + F.pmod(hash_draw(seed, field, row), F.lit(high - low + 1).cast("bigint"))

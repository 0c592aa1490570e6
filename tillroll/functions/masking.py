"""Tokens that stand for values and cannot be traced back without a secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text column under ``secret``, in lowercase hex; null stays null.

    Equal texts get equal tokens under one secret. The secret takes part in the query
    plan, so protect event logs of the session as the secret itself.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)

"""Aggregates that summarise a set without collecting its members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, lit, xxhash64


def set_fingerprint(member_col: str) -> Column:
    """Aggregate a group's members, which must be distinct, into an order-independent 128-bit hash."""
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), member_col))) for seed in (1, 2))
    return concat_ws("-", *hashes)

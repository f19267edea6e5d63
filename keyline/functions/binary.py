"""Decoding of fixed-layout binary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int32_be(b: Column, pos: int) -> Column:
    """Big-endian signed 32-bit integer at 1-based byte ``pos`` of binary ``b``."""
    u = F.conv(F.hex(F.substring(b, pos, 4)), 16, 10).cast("long")
    return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u).cast("int")

"""Partition routing of keyed records, as a log producer does it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyline.functions.murmur import key_partition, murmur2

INT_MIN = -(2**31)


def by_key(key: Column, n: int) -> Column:
    """Default routing: (murmur2(key) & 0x7fffffff) mod n; equal keys share a partition."""
    return key_partition(key, n)


def hot_key(key: Column, n: int, hot: bytes) -> Column:
    """A dedicated last partition for one heavy key; other keys hash over the first n - 1.

    Other keys go to abs(h) rem (n - 1) under 32-bit integer rules, h being the
    signed murmur2 hash: abs of the lowest int stays negative and the remainder
    takes the dividend's sign, exactly as the producer-side partitioner computes it.
    Null keys get no partition.
    """
    if n < 2:
        raise ValueError("hot-key routing needs at least two partitions")
    h = murmur2(key).cast("long")
    abs32 = F.when(h == F.lit(INT_MIN), h).otherwise(F.abs(h))
    rest = (abs32 % F.lit(n - 1)).cast("int")
    return F.when(key.isNull(), F.lit(None).cast("int")).when(key == F.lit(hot), F.lit(n - 1)).otherwise(rest)


def round_robin(seq: Column, n: int) -> Column:
    """Keyless routing: the record's number mod n."""
    return F.pmod(seq, F.lit(n)).cast("int")

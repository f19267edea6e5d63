"""Shared inputs of the jobs: each log read once per position, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.sources.logs import once_per_position, read_table

ARRIVAL = ["timestamp", "partition", "offset"]


def log(spark: SparkSession, data_dir: str, name: str, where: F.Column | None = None) -> DataFrame:
    """A log table with each log position once.

    ``where`` is applied before the copies are dropped: a copy is the same row,
    so the result is the same, and the predicate reaches the Parquet scan as a
    pushed filter instead of waiting behind the de-duplication shuffle.
    """
    t = read_table(spark, data_dir, name)
    if where is not None:
        t = t.where(where)
    return once_per_position(t)


def raw_log(spark: SparkSession, data_dir: str, name: str, where: F.Column | None = None) -> DataFrame:
    """A log table as landed, copies included.

    For jobs that only pick rows by an order (latest, earliest, max-by) or
    keep the first holder of a value: a copy is identical to its original,
    so it can never change such a choice, and skipping the de-duplication
    saves a full shuffle of the log.
    """
    t = read_table(spark, data_dir, name)
    return t.where(where) if where is not None else t


def arrival() -> F.Column:
    """Arrival order of log records: log-append time, then partition, then offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL])

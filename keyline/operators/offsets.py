"""Log positions: per-partition bounds, start positions and replay filters.

A position is always the next offset to read.  Bounds and start positions have
one row per log partition, a number that the topic's layout fixes and its length
does not change, so they are broadcast; the replay itself is then a filter on
each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POLICIES = ("earliest", "latest", "error")


def bounds(log_df: DataFrame) -> DataFrame:
    """Per topic and partition: earliest offset, end (largest + 1), records."""
    return log_df.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("end"),
        F.count(F.lit(1)).alias("records"),
    )


def resolve_start(b: DataFrame, wanted: F.Column, on_invalid: str = "earliest") -> DataFrame:
    """Add ``start``: ``wanted`` when earliest <= wanted <= end, else the reset policy."""
    if on_invalid not in POLICIES:
        raise ValueError(f"on_invalid must be one of {POLICIES}")
    valid = wanted.isNotNull() & (wanted >= F.col("earliest")) & (wanted <= F.col("end"))
    if on_invalid == "earliest":
        fallback = F.col("earliest")
    elif on_invalid == "latest":
        fallback = F.col("end")
    else:
        fallback = F.raise_error(
            F.format_string("position %s is outside [%d, %d] of partition %d", wanted.cast("string"), F.col("earliest"), F.col("end"), F.col("partition"))
        ).cast("long")
    return b.withColumn("start", F.when(valid, wanted).otherwise(fallback))


def read_from(log_df: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's ``start``."""
    s = F.broadcast(starts.select(F.col("topic").alias("_st"), F.col("partition").alias("_sp"), "start"))
    j = log_df.join(s, (log_df.topic == s._st) & (log_df.partition == s._sp), "inner")
    return j.where(F.col("offset") >= F.col("start")).select(*log_df.columns)


# -- positions already read, as ranges ------------------------------------------

#: Offsets that one piece of a log partition spans when its records are put in order or compared.
PIECE = 1 << 14


def _piece(offset: str) -> F.Column:
    return F.floor(F.col(offset) / F.lit(PIECE))


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges: ``topic``, ``partition``, ``first`` and ``last``.

    There is one range between any two gaps of a log partition.  Copies don't matter.  Records
    are ordered within short pieces of a partition, so that a long one is no task of its own.
    """
    piece = Window.partitionBy("topic", "partition", "_piece").orderBy("offset")
    numbered = records.select("topic", "partition", "offset", _piece("offset").alias("_piece"))
    runs = numbered.withColumn("_run", F.col("offset") - F.dense_rank().over(piece)).groupBy("topic", "partition", "_piece", "_run")
    return merge_ranges(runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or follow each other."""
    log = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reached = F.max("last").over(log.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("_open", F.when(reached.isNull() | (F.col("first") > reached + 1), F.col("first")))
    grouped = opened.withColumn("_open", F.max("_open").over(log.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("topic", "partition", F.col("_open").alias("first")).agg(F.max("last").alias("last"))


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose position is in none of the ``ranges``.

    Only what the ranges have in common with the offsets of ``records`` is looked at, cut into
    pieces, so that a record is compared with the ranges near it.
    """
    spans = records.groupBy("topic", "partition").agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    near = ranges.join(F.broadcast(spans), ["topic", "partition"]).where("first <= _high and last >= _low")
    near = near.select("topic", "partition", F.greatest("first", "_low").alias("first"), F.least("last", "_high").alias("last"))
    near = near.withColumn("_piece", F.explode(F.sequence(_piece("first"), _piece("last"))))
    keyed = records.withColumn("_piece", _piece("offset"))
    same = [keyed[name] == near[name] for name in ("topic", "partition", "_piece")]
    return keyed.join(near, [*same, keyed["offset"].between(near["first"], near["last"])], "left_anti").drop("_piece")

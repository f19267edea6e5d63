"""Changelog tables: snapshots, change feeds, compaction and table-table joins.

A changelog is a log keyed by some column where each record replaces the key's
value and a null value (a tombstone) deletes the key.  The latest record is
always chosen first and deletion applied second, so an old value never
resurfaces after a delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators.scans import previous


def latest_per_key(df: DataFrame, key: str | Column, order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the ``keep`` columns of its latest row by ``order``.

    ``max_by`` is a partial aggregate, so a hot key is pre-reduced on the map
    side before the shuffle and no task sees a whole key.
    """
    k = F.col(key) if isinstance(key, str) else key
    latest = df.groupBy(k.alias("_key")).agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return latest.select("_key", "_row.*")


def snapshot(
    df: DataFrame,
    key: str | Column,
    value: str,
    order: list[str],
    keep: list[str] | None = None,
) -> DataFrame:
    """Current table of a changelog: latest row per key, tombstoned keys removed."""
    keep = keep or [value]
    if value not in keep:
        keep = keep + [value]
    return latest_per_key(df, key, order, keep).where(F.col(value).isNotNull())


def change_feed(
    df: DataFrame,
    key: str,
    value: str,
    order: list[Column],
    bucket: Column,
) -> DataFrame:
    """Changelog → stream of insert, update and delete events.

    The live value before a row is the previous row's value (null after a
    delete or at first), so one ordered 'previous row' scan gives every change.
    A tombstone for an absent key produces nothing.
    """
    withprev = previous(df, [key], order, bucket, F.col(value), "_before")
    old = F.col("_before.v")
    new = F.col(value)
    op = (
        F.when(new.isNotNull() & old.isNull(), F.lit("insert"))
        .when(new.isNotNull() & old.isNotNull(), F.lit("update"))
        .when(new.isNull() & old.isNotNull(), F.lit("delete"))
    )
    return withprev.withColumn("op", op).withColumn("old_name", old).where(F.col("op").isNotNull()).drop("_before")


def compact(df: DataFrame, key_cols: list[str], offset: str, tail: Column) -> DataFrame:
    """Log compaction: below the active tail keep each key's newest record per
    log partition (tombstones included, at its original offset); keep the
    tail untouched.  Offsets are never renumbered."""
    head = df.where(~tail)
    newest = head.groupBy(*key_cols).agg(F.max(offset).alias(offset))
    kept_head = head.join(newest, key_cols + [offset], "left_semi")
    return kept_head.unionByName(df.where(tail))


def join_tables(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join two current tables on their key; ``how`` is 'inner', 'left' or 'full'.

    Both snapshots hold one row per key, so the join is one-to-one and Spark's
    shuffled join (or a broadcast chosen by adaptive execution at run time)
    applies; the full join coalesces the key from either side.
    """
    j = left.alias("l").join(right.alias("r"), F.col(f"l.{key}") == F.col(f"r.{key}"), how)
    others_l = [F.col(f"l.{c}") for c in left.columns if c != key]
    others_r = [F.col(f"r.{c}") for c in right.columns if c != key]
    return j.select(F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key), *others_l, *others_r)

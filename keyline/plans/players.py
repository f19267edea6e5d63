"""Jobs over the player changelog: current table, change feed, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import MICROS, at, bucket
from keyline.operators.tables import change_feed, compact, snapshot
from keyline.plans.common import ARRIVAL, arrival, log, raw_log
from keyline.session import job_folder


def player_snapshot(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Current player table (id, name, updated_at), deletes applied, optionally as of a time."""
    # The latest row is a choice by order, which copies cannot change.
    changes = raw_log(spark, data_dir, "player_changes", where=None if as_of is None else F.col("timestamp") <= at(as_of))
    snap = snapshot(changes, "id", "name", ARRIVAL, keep=["name", "timestamp"])
    return snap.select(F.col("_key").alias("id"), "name", F.col("timestamp").alias("updated_at"))


def table_changes_between(
    spark: SparkSession, data_dir: str, start: str = "2026-02-09 00:00", end: str = "2026-02-23 00:00"
) -> DataFrame:
    """What turns the player table of time ``start`` into that of ``end``: op, old and new name per id that differs.

    The log is read once: each id's latest name up to either time is a partial aggregate.
    """
    times = {"old": at(start), "new": at(end)}
    rows = raw_log(spark, data_dir, "player_changes", where=F.col("timestamp") <= F.greatest(*times.values()))
    latest = rows.groupBy("id").agg(
        *[F.max_by("name", F.when(F.col("timestamp") <= time, arrival())).alias(f"{side}_name") for side, time in times.items()]
    )
    old, new = F.col("old_name"), F.col("new_name")
    op = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    return latest.where(~old.eqNullSafe(new)).select("id", op.alias("op"), "old_name", "new_name")


def player_changes_feed(spark: SparkSession, data_dir: str, bucket_us: int = MICROS["d"]) -> DataFrame:
    """The player changelog as insert / update / delete events with old and new names."""
    changes = log(spark, data_dir, "player_changes")
    feed = change_feed(
        changes, "id", "name", [F.col(c) for c in ARRIVAL], bucket(F.col("timestamp"), bucket_us)
    )
    return feed.select(
        "partition",
        "offset",
        "id",
        "op",
        "old_name",
        F.col("name").alias("new_name"),
        "timestamp",
    )


def compact_player_log(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-02-23 00:00", folder: str | None = None
) -> DataFrame:
    """Compacted player log: newest record per (topic, partition, id) below the cutoff, tail kept.

    It is written under ``folder``, by default a new one, and returned as read back.
    """
    folder = folder or job_folder(spark, "compacted-players")
    write_compacted_log(spark, data_dir, folder, cutoff)
    return spark.read.parquet(f"{folder}/log").select("partition", "offset", "timestamp", "id", "name")


def next_offsets(changes: DataFrame) -> DataFrame:
    """Next offset to append per topic and partition (largest offset + 1)."""
    return changes.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def write_compacted_log(spark: SparkSession, data_dir: str, out_dir: str, cutoff: str = "2026-02-23 00:00") -> None:
    """Write the compacted player log, sorted by partition and offset, and keep
    each partition's next offset beside it, so appends continue where the
    uncompacted log ended even when compaction removed its newest rows."""
    changes = log(spark, data_dir, "player_changes")
    kept = compact(changes, ["topic", "partition", "id"], "offset", F.col("timestamp") >= at(cutoff))
    kept.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset").write.parquet(f"{out_dir}/log")
    next_offsets(changes).write.parquet(f"{out_dir}/next_offsets")


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.
PLAYER_SNAPSHOT_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_changes),
l AS (SELECT id, arg_max_null({'name': name, 't': timestamp}, (timestamp, partition, "offset")) AS r
      FROM p GROUP BY id)
SELECT id, r.name AS name, r.t AS updated_at FROM l WHERE r.name IS NOT NULL
"""

TABLE_CHANGES_BETWEEN_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_changes),
a AS (SELECT id, arg_max_null(name, (timestamp, partition, "offset")) AS name
      FROM p WHERE timestamp <= TIMESTAMPTZ '2026-02-09 00:00:00+00' GROUP BY id),
b AS (SELECT id, arg_max_null(name, (timestamp, partition, "offset")) AS name
      FROM p WHERE timestamp <= TIMESTAMPTZ '2026-02-23 00:00:00+00' GROUP BY id)
SELECT id, CASE WHEN a.name IS NULL THEN 'insert' WHEN b.name IS NULL THEN 'delete' ELSE 'update' END AS op,
       a.name AS old_name, b.name AS new_name
FROM a FULL JOIN b USING (id) WHERE a.name IS DISTINCT FROM b.name
"""

PLAYER_CHANGES_FEED_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_changes),
r AS (SELECT *, lag(name) OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") AS old_name FROM p)
SELECT partition, "offset", id,
       CASE WHEN name IS NOT NULL AND old_name IS NULL THEN 'insert'
            WHEN name IS NOT NULL THEN 'update' ELSE 'delete' END AS op,
       old_name, name AS new_name, timestamp
FROM r WHERE name IS NOT NULL OR old_name IS NOT NULL
"""

COMPACT_PLAYER_LOG_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_changes)
SELECT partition, "offset", timestamp, id, name FROM p WHERE timestamp >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
UNION ALL
SELECT partition, "offset", timestamp, id, name FROM p WHERE timestamp < TIMESTAMPTZ '2026-02-23 00:00:00+00'
QUALIFY "offset" = max("offset") OVER (PARTITION BY topic, partition, id)
"""

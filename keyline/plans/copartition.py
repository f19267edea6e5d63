"""Copies of the player logs in which all records of a player lie in the same partition.

Logs that are partitioned alike can be joined partition by partition, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import MICROS, bucket
from keyline.operators import routing
from keyline.operators.scans import running
from keyline.plans.common import ARRIVAL, log
from keyline.session import job_folder

#: The player logs, and the column that holds the player's id.
PLAYER_LOGS = {"score_events": "player_id", "launch_events": "player_id", "player_changes": "id"}


def _numbered(rows: DataFrame, by: list[str], out: str) -> DataFrame:
    """Number rows from 0 in order of arrival; a busy ``by`` is numbered by many tasks."""
    order, day = [F.col(name) for name in ARRIVAL], bucket("timestamp", MICROS["d"])
    return running(rows, by, order, day, F.lit(1).cast("long"), "sum", "_count").withColumn(out, F.col("_count") - 1).drop("_count")


def routed(records: DataFrame, player: str, n: int) -> DataFrame:
    """Add ``new_partition`` by the hash of the player's id, computed once for each player; null where there is none."""
    players = records.where(F.col(player).isNotNull()).select(F.col(player).alias("_player")).distinct()
    places = players.withColumn("new_partition", routing.by_key(F.encode(F.col("_player").cast("string"), "UTF-8"), n))
    return records.join(places, F.col(player) == F.col("_player"), "left").drop("_player")


def copartitioned(records: DataFrame, player: str, n: int) -> DataFrame:
    """Add ``new_partition`` and ``new_offset``: by the hash of the player's id, or in turn where there is none.

    The records are written with their partitions first, since numbering reads them several times.
    """
    found, folder = routed(records, player, n), job_folder(records.sparkSession, "routed-records")
    found.write.parquet(folder)
    found = records.sparkSession.read.schema(found.schema).parquet(folder)
    known, unknown = found.where(F.col(player).isNotNull()), found.where(F.col(player).isNull()).drop("new_partition")
    unknown = _numbered(unknown, ["topic"], "_turn")
    unknown = unknown.withColumn("new_partition", routing.round_robin(F.col("_turn"), n)).drop("_turn")
    return _numbered(known.unionByName(unknown), ["topic", "new_partition"], "new_offset")


def copartition_player_logs(spark: SparkSession, data_dir: str, n: int = 12, folder: str | None = None) -> DataFrame:
    """Copy the score, launch and player logs to topics of ``n`` partitions by player; returns each record's old and new place.

    The copies are written under ``folder``, one log each, in folders by topic and new partition, with all
    other columns as they were and the place in the source beside them.
    """
    folder, places = folder or job_folder(spark, "by-player"), None
    for table, player in PLAYER_LOGS.items():
        moved = copartitioned(log(spark, data_dir, table), player, n)
        others = [name for name in moved.columns if name not in ("partition", "offset", "new_partition", "new_offset")]
        source = F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")
        place = F.col("new_partition").cast("int").alias("partition"), F.col("new_offset").alias("offset")
        copy, path = moved.select(*others, *source, *place), f"{folder}/{table}"
        copy.hint("rebalance", "topic", "partition").sortWithinPartitions("topic", "partition", "offset").write.partitionBy("topic", "partition").parquet(path)
        written = spark.read.schema(copy.schema).parquet(path).select("topic", "source_partition", "source_offset", "partition", "offset")
        places = written if places is None else places.unionByName(written)
    return places

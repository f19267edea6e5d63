"""The history of a changelog table: every version of a row and the period it was valid.

The history is a stored table that new changelog records extend.  A record closes the version
before it, and one that lands late fits itself in between.  Only the buckets that hold
changed ids are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import MICROS
from keyline.operators.scans import previous
from keyline.session import job_folder
from keyline.sources.logs import once_per_position, read_stream
from keyline.streaming.run import each_batch
from keyline.streaming.store import Keyed, TableStore

# Deletions are kept with a null name: they tell versions that land later where to end.
VERSIONS = Keyed(
    "topic string, partition int, offset long, id long, name string, valid_from timestamp, valid_to timestamp",
    ["id"],
    ["valid_from", "partition", "offset"],
)


def with_ends(rows: DataFrame) -> DataFrame:
    """Set ``valid_to`` of every changelog row: the time of the id's next row, by time and position."""
    # The next row is the previous one of the reversed order, which is found without sorting a whole id in one task.
    reverse = [-F.unix_micros("valid_from"), -F.col("partition"), -F.col("offset")]
    day = F.floor(reverse[0] / F.lit(MICROS["d"]))
    placed = previous(once_per_position(rows).drop("valid_to"), ["id"], reverse, day, F.col("valid_from"), "_next")
    return placed.withColumn("valid_to", F.col("_next.v")).drop("_next")


def history_store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, folder, {"versions": VERSIONS})


def extend_history(store: TableStore, changes: DataFrame) -> None:
    """Add changelog records to the stored history; those it holds already change nothing."""
    fresh = changes.select("topic", "partition", "offset", "id", "name", F.col("timestamp").alias("valid_from"))
    store.commit(merge={"versions": (fresh.withColumn("valid_to", F.lit(None).cast("timestamp")), with_ends)})


def player_history(
    spark: SparkSession, data_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None, trigger: str | None = "available_now"
) -> DataFrame:
    """Every name a player has had, from when and until when (null: still).

    Extends the history stored in ``folder`` with what was appended to the changelog since the last run.
    """
    folder = folder or job_folder(spark, "player_history")
    store = history_store(spark, folder)
    changes = read_stream(spark, data_dir, "player_changes", max_files_per_trigger)
    each_batch(changes, folder, lambda batch: extend_history(store, batch), trigger)
    return store.read("versions").where("name is not null").select("partition", "offset", "id", "name", "valid_from", "valid_to")


# Deleted players are kept without a name, so that an older record that lands late doesn't bring them back.
PLAYERS = Keyed("id long, latest struct<timestamp: timestamp, partition: int, offset: bigint, name: string>", ["id"])


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("latest").alias("latest"))


def player_table(
    spark: SparkSession, data_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None, trigger: str | None = "available_now"
) -> DataFrame:
    """The current player table, deletes applied, kept in ``folder`` and upserted with what was appended to the changelog.

    A lookup of one player, ``TableStore.read("players", (id,))``, opens one bucket.
    """
    folder = folder or job_folder(spark, "player_table")
    store = TableStore(spark, folder, {"players": PLAYERS})

    def upsert(batch: DataFrame) -> None:
        store.commit(merge={"players": (_latest(batch.select("id", F.struct("timestamp", "partition", "offset", "name").alias("latest"))), _latest)})

    each_batch(read_stream(spark, data_dir, "player_changes", max_files_per_trigger), folder, upsert, trigger)
    live = store.read("players").where("latest.name is not null")
    return live.select("id", F.col("latest.name").alias("name"), F.col("latest.timestamp").alias("updated_at"))


# Reference SQL (DuckDB dialect), used by the tests.
PLAYER_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_changes),
v AS (SELECT *, lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") AS valid_to FROM p)
SELECT partition, "offset", id, name, timestamp AS valid_from, valid_to FROM v WHERE name IS NOT NULL
"""

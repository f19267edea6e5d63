"""Declared schemas and readers for the platform's logs and tables.

Every log table starts with the columns of Spark's Kafka source (``topic``,
``partition``, ``offset``, ``timestamp``), so the same operators run over
Parquet landing folders and over a live topic.  Nothing is inferred: each
reader passes a declared ``StructType``, so the scan reads exactly the listed
columns and later projections prune further.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_POSITION = ["topic", "partition", "offset"]

_LOG = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
]


def _log(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(_LOG) + list(fields))


SCHEMAS: dict[str, T.StructType] = {
    "score_events": _log(
        T.StructField("event_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ),
    "launch_events": _log(
        T.StructField("launch_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ),
    "player_changes": _log(
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ),
    "text_lines": _log(
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ),
    "post_log": _log(
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ),
    "contact_log": _log(
        T.StructField("key", T.BinaryType()),
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("value", T.BinaryType()),
    ),
    "price_ticks": _log(
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ),
    "send_receipts": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("sent_at", T.TimestampType()),
            T.StructField("outcome", T.StringType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
        ]
    ),
    "consumer_positions": T.StructType(
        [
            T.StructField("group_id", T.StringType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("committed_at", T.TimestampType()),
        ]
    ),
    "games": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
}

# Topic name of each log table, as its records carry it.
TOPICS = {
    "text_lines": "wordcount-input",
    "post_log": "tweets",
    "score_events": "score-events",
    "launch_events": "game-launches",
    "player_changes": "players",
    "price_ticks": "stock-ticks",
}


def table_path(data_dir: str, name: str) -> str:
    """Pattern of all that belongs to a table.

    That is ``<name>.parquet``, one file or a folder of part files, and whatever was
    appended later as ``<name>-<anything>.parquet``.
    """
    return f"{data_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: the same files as ``read_table``, and those that appear later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name))


def once_per_position(df: DataFrame) -> DataFrame:
    """Keep one row per log position: a record landed twice verbatim counts once.

    A position names one record, so copies are whole-row duplicates; Spark
    plans this as a partial (map-side) aggregate before the shuffle.
    """
    return df.dropDuplicates(LOG_POSITION)

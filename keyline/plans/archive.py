"""The archive of all topics in daily folders, with a manifest.

A run writes each record once, under folders by topic and day of log time, and compares what it
wrote with the log.  Only then does the manifest point to the new folders, so archiving a
day again replaces it, and an archive that doesn't hold what it should is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import utc_date
from keyline.session import job_folder
from keyline.sources import files
from keyline.sources.logs import SCHEMAS, once_per_position, read_table
from keyline.streaming.store import Keyed, TableStore

LOGS = ["score_events", "launch_events", "player_changes", "text_lines", "post_log", "contact_log", "price_ticks"]
_DAY = ["topic", "partition", "day"]
_FACTS = ["records", "first_offset", "last_offset"]
MANIFEST = Keyed(
    "topic string, partition int, day date, records long, first_offset long, last_offset long, missing long, repeats long, "
    "`table` string, run int",
    ["topic", "day"],
    ["partition"],
)


def archive_store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, folder, {"manifest": MANIFEST})


def _latest_run(rows: DataFrame) -> DataFrame:
    """The rows of each day's last run: a day is replaced as a whole, with all its partitions."""
    last = rows.groupBy("topic", "day").agg(F.max("run").alias("run"))
    return rows.join(last, ["topic", "day", "run"], "left_semi")


def _facts(records: DataFrame, *more: F.Column) -> DataFrame:
    offsets = F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    return records.groupBy(*_DAY).agg(F.count_distinct("offset").alias("records"), *offsets, F.count("*").alias("landed"), *more)


def archive_topics(spark: SparkSession, data_dir: str, folder: str | None = None, tables: list[str] = LOGS) -> DataFrame:
    """Archive the logs and return the manifest: what each topic, partition and day holds, misses and repeats."""
    folder = folder or job_folder(spark, "archive")
    store = archive_store(spark, folder)
    run, manifest = store.commits(), None
    while files.exists(spark, f"{folder}/runs/{run}"):  # of a run that failed
        run += 1
    for table in tables:
        rows = read_table(spark, data_dir, table).withColumn("day", utc_date("timestamp"))
        path = f"{folder}/runs/{run}/{table}"
        once_per_position(rows).hint("rebalance", "topic", "day").write.partitionBy("topic", "day").parquet(path)
        written = _facts(_read(spark, f"{path}", table)).select(*_DAY, *[F.col(name).alias(f"w_{name}") for name in [*_FACTS, "landed"]])
        both = store.land(_facts(rows).join(written, _DAY, "full"))
        same = [F.col(name).eqNullSafe(F.col(f"w_{name}")) for name in _FACTS] + [F.col("records").eqNullSafe(F.col("w_landed"))]
        wrong = both.where(~F.least(*same)).first()
        if wrong:
            raise RuntimeError(f"the archive doesn't hold what {table} does: {wrong.asDict()}")
        missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
        days = both.select(
            *_DAY, *_FACTS, missing.alias("missing"), (F.col("landed") - F.col("records")).alias("repeats"), F.lit(table).alias("table"), F.lit(run).alias("run")
        )
        manifest = days if manifest is None else manifest.unionByName(days)
    store.commit(merge={"manifest": (manifest, _latest_run)})
    return store.read("manifest").drop("table", "run")


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    columns = [f"`{field.name}` {field.dataType.simpleString()}" for field in SCHEMAS[table]]
    return spark.read.schema(", ".join([*columns, "day date"])).parquet(path)


def read_archive(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All archived records of a log table, each once, from the folders that the manifest names."""
    held = archive_store(spark, folder).read("manifest").where(F.col("table") == table).select("topic", "day", "run").distinct()
    runs = sorted(row.run for row in held.select("run").distinct().collect())
    found = None
    for run in runs:
        part = _read(spark, f"{folder}/runs/{run}/{table}", table).join(F.broadcast(held.where(F.col("run") == run)), ["topic", "day"], "left_semi")
        found = part if found is None else found.unionByName(part)
    return (found if found is not None else spark.createDataFrame([], SCHEMAS[table]).withColumn("day", utc_date("timestamp"))).select(*SCHEMAS[table].names)


# Reference SQL (DuckDB dialect), used by the tests.
ARCHIVE_TOPICS_SQL = " UNION ALL ".join(
    f"""
SELECT topic, partition, CAST(timestamp AS DATE) AS day, count(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeats
FROM {table} GROUP BY 1, 2, 3
"""
    for table in LOGS
)

"""Removal of lines that many documents share, with counts kept in levelled sorted runs.

Menus, notices and signatures recur on many documents.  How many documents hold a line
is known only after all of them came in, batch by batch, so the counts are kept on disk.
A run is a table of line hashes and counts, bucketed and sorted by hash.  Each batch is
merge-anti-joined with the runs, which sets aside the lines that are known to be common
already, and the counts of its other lines become a run of the first level.  When a level
has ``fanout`` runs, they are merged into one of the next.  Runs stay few and each line is
rewritten once for each level, however many batches come.

All of it is DataFrame code.  Lines are compared by a 64-bit hash of their key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.lookup import look_up
from keyline.session import job_folder

_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    # Lower-casing everything is faster and the same thing for plain ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


class LineRuns:
    """Counts of documents by line hash.

    ``common`` is the number of documents that makes a line common, ``fanout`` the number of runs
    that a level takes before they are merged.  The runs are tables in the session's catalog,
    with their files in the shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, common: int, fanout: int = 3):
        self.spark, self.common, self.fanout = spark, common, fanout
        self.folder, self.name = job_folder(spark, "line-runs"), f"line_runs_{uuid.uuid4().hex[:12]}"
        self.levels: list[list[int]] = []  # numbers of the runs of each level
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        buckets, run = int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.written
        table = counts.repartition(buckets, "line").write.bucketBy(buckets, "line").sortBy("line")
        table.option("path", f"{self.folder}/{run}").saveAsTable(f"{self.name}_{run}")
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._summed(self.levels[level]), []
            self._write(merged, level + 1)

    def _summed(self, runs: list[int]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed tables for one bucketed table, and sums wrongly.
        files = self.spark.read.schema("line long, docs long").parquet(*[f"{self.folder}/{run}" for run in runs])
        return files.groupBy("line").agg(F.sum("docs").alias("docs"))

    def add(self, lines: DataFrame) -> None:
        """Count a batch: column ``line`` holds each line hash once for each document."""
        counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
        for run in [run for level in self.levels for run in level]:
            known = self.spark.table(f"{self.name}_{run}")
            counts = counts.join(known.where(F.col("docs") >= self.common), "line", "left_anti")
        self._write(counts, 0)

    def common_lines(self) -> DataFrame:
        """Hashes of the common lines, and documents counted for each: at least ``common``, at most all that hold it."""
        return self._summed([run for level in self.levels for run in level]).where(F.col("docs") >= self.common)


def drop_common_lines(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, batches: int = 4) -> DataFrame:
    """Remove from ``text`` every line whose key stands in ``least_docs`` documents or more.

    A line's key is the line without white space at its ends and with A-Z in lower case; keys
    shorter than ``least_chars`` stay.  Lines end at ``\\n``.  All lines of a common key go, the
    first ones too.  Each row counts as a document, repeated rows and rows without an id as well.
    A null or empty text is one empty line.  Adds ``n_lines``, the number of lines before, and
    ``n_dropped``; all other columns stay, but for earlier ones of these two names.

    The documents are counted in ``batches`` parts, as if they had come in one after the other.
    """
    spark = docs.sparkSession
    path = f"{job_folder(spark, 'common-lines')}/documents"
    text = F.coalesce("text", F.lit(""))
    key = F.transform(F.split(text, "\n", -1), line_key)
    lines = F.transform(key, lambda k: F.when(F.char_length(k) >= max(least_chars, 1), F.xxhash64(k)))
    row = F.monotonically_increasing_id()
    docs.select(row.alias("row"), (F.spark_partition_id() % batches).alias("batch"), lines.alias("lines"), F.struct("*").alias("doc")).write.parquet(path)
    landed = spark.read.parquet(path)

    runs = LineRuns(spark, least_docs)
    for batch in range(batches):
        # A file belongs to one batch, so its statistics spare the others from being read.
        runs.add(landed.where(F.col("batch") == batch).select(F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")))
    common = f"{runs.folder}/common"
    runs.common_lines().write.parquet(common)

    places = landed.select("row", F.posexplode("lines").alias("place", "line")).where("line is not null")
    found = look_up(places, spark.read.parquet(common), "line", "docs")
    dropped = found.groupBy("row").agg(F.collect_list("place").alias("dropped"))
    whole = landed.select("row", "doc").join(dropped, "row", "left")
    text = F.coalesce("doc.text", F.lit(""))
    parts = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("dropped"))
    left = F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda place: parts[place]), "\n"))
    columns = [left.alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return whole.select(*columns, F.size(parts).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))

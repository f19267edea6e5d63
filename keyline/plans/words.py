"""The word-count job over the text-line topic, in batch form.

Words are lower-cased and split at runs of characters other than ASCII
letters, digits and underscore (see ``keyline.functions.text.split_words``);
the word 'the' is dropped; each word's count is published as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.text import split_words
from keyline.functions.time import MICROS, bucket
from keyline.operators.scans import running
from keyline.plans.common import log

STOP_WORD = "the"


def words_of(lines: DataFrame) -> DataFrame:
    """One row per word of each non-null line, with its 0-based position."""
    return lines.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.posexplode(split_words("value")).alias("position", "word")
    )


def count_words(lines: DataFrame) -> DataFrame:
    """Word counts as (key, value) strings; partial aggregation pre-counts per task."""
    w = words_of(lines).where(F.col("word") != STOP_WORD)
    counts = w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("word").alias("key"), F.col("n").cast("string").alias("value"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word of the text-line topic except 'the'."""
    return count_words(log(spark, data_dir, "text_lines"))


def word_count_updates(spark: SparkSession, data_dir: str, bucket_us: int = MICROS["h"]) -> DataFrame:
    """Every kept word occurrence with the running count its word has reached.

    Occurrences are ordered by the line's (timestamp, partition, offset) and
    the word's position; the running count is a bucketed scan per word, so a
    very common word is split over time buckets rather than sorted in one task.
    """
    w = words_of(log(spark, data_dir, "text_lines")).where(F.col("word") != STOP_WORD)
    r = running(
        w,
        by=["word"],
        order=[F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("position")],
        bucket=bucket("timestamp", bucket_us),
        value=F.lit(1).cast("long"),
        how="sum",
        out="running_count",
    )
    return r.select("partition", "offset", F.col("position").cast("int").alias("position"), "word", "running_count")


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.
_WORDS = """
WITH t AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
w AS (SELECT partition, "offset", timestamp, value, lower(value) AS low,
             regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS found FROM t),
x AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN value = '' THEN ['']
              WHEN NOT regexp_matches(low, '^[A-Za-z0-9_]') AND len(found) > 0 THEN list_concat([''], found)
              ELSE found END AS words
  FROM w
),
u AS (SELECT partition, "offset", timestamp, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position
      FROM x)
"""

WORD_COUNT_SQL = _WORDS + """
SELECT word AS key, CAST(count(*) AS VARCHAR) AS value FROM u WHERE word <> 'the' GROUP BY word
"""

WORD_COUNT_UPDATES_SQL = _WORDS + """
SELECT partition, "offset", CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", position ROWS UNBOUNDED PRECEDING)
         AS running_count
FROM u WHERE word <> 'the'
"""

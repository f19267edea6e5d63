"""Jobs over the price-tick stream: trailing averages, daily ranges and gainers,
and time-based retention of the tick log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.time import micros, utc_date
from keyline.plans.common import log, raw_log
from keyline.session import job_folder


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return log(spark, data_dir, "price_ticks", where=F.col("price").isNotNull())


def price_moving_average(
    spark: SparkSession, data_dir: str, span: str = "1h", bucket: str = "5m"
) -> DataFrame:
    """Trailing average per symbol over [ts - span, ts] at every tick (equal times included).

    A tick enters the average at its time and leaves it just after ts + span.
    Time is cut into buckets (``bucket`` wide, at most the span).  For a tick in
    one of them, the average holds the ticks that entered in its bucket up to
    its time, those that leave in its bucket from its time on, and all that
    entered before and leave after the bucket, which are summed up beforehand.
    So two running sums per (symbol, bucket) are enough: the work grows with
    the ticks, and a hot symbol is spread over its buckets.
    """
    span_us = micros(span)
    width = min(micros(bucket), span_us)
    t = _ticks(spark, data_dir).withColumn("_in", F.unix_micros("ts")).withColumn("_out", F.col("_in") + F.lit(span_us))
    cell = {c: F.floor(F.col(c) / F.lit(width)).cast("long") for c in ("_in", "_out")}
    moves = F.array(F.struct(F.lit(True).alias("own"), F.col("_in").alias("at")), F.struct(F.lit(False).alias("own"), F.col("_out").alias("at")))
    rows = t.select(
        "partition", "offset", "symbol", "ts", "price", F.lit(1).cast("long").alias("_n"), F.explode(moves).alias("_m")
    ).select("*", F.col("_m.own").alias("_own"), F.col("_m.at").alias("_at")).drop("_m")
    rows = rows.withColumn("_b", F.floor(F.col("_at") / F.lit(width)).cast("long"))
    if width < span_us:
        spans = t.groupBy("symbol", cell["_in"].alias("_first"), cell["_out"].alias("_last")).agg(
            F.sum("price").alias("price"), F.count(F.lit(1)).alias("_n")
        )
        between = spans.where("_last - _first > 1").withColumn("_b", F.explode(F.expr("sequence(_first + 1, _last - 1)")))
        whole = between.groupBy("symbol", "_b").agg(F.sum("price").alias("price"), F.sum("_n").alias("_n"))
        # They leave after every tick of the bucket.
        whole = whole.withColumn("_own", F.lit(False)).withColumn("_at", (F.col("_b") + 1) * F.lit(width))
        rows = rows.unionByName(whole, allowMissingColumns=True)
    part = Window.partitionBy("symbol", "_b")
    entered = part.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    leaving = part.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str) -> Column:
        own, other = F.when(F.col("_own"), F.col(column)), F.when(~F.col("_own"), F.col(column))
        return F.sum(own).over(entered) + F.coalesce(F.sum(other).over(leaving), F.lit(0))

    out = rows.withColumn("_sum", total("price")).withColumn("ticks", total("_n")).where("_own")
    return out.select("partition", "offset", "symbol", "ts", "price", (F.col("_sum") / F.col("ticks")).alias("avg_price"), "ticks")


def price_daily_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest price per symbol and UTC day."""
    t = _ticks(spark, data_dir)
    return t.groupBy(utc_date("ts").alias("day"), "symbol").agg(
        F.min("price").alias("low"), F.max("price").alias("high"), F.count(F.lit(1)).alias("ticks")
    )


def daily_top_gainers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each UTC day's k symbols with the largest close - open gain.

    Open and close are min_by / max_by over (ts, partition, offset): partial
    aggregates, so a hot symbol is reduced on the map side.  The ranking then
    sorts one row per symbol and day.
    """
    # Open and close are choices by order, which copies cannot change.
    t = raw_log(spark, data_dir, "price_ticks", where=F.col("price").isNotNull())
    order = F.struct("ts", "partition", "offset")
    daily = t.groupBy(utc_date("ts").alias("day"), "symbol").agg(
        F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close")
    )
    daily = daily.withColumn("gain", F.col("close") - F.col("open"))
    w = Window.partitionBy("day").orderBy(F.col("gain").desc(), F.col("symbol").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "symbol", "open", "close", "gain")


def retain_log_by_age(
    spark: SparkSession, data_dir: str, now: str = "2026-03-02 00:00", retention: str = "7d", folder: str | None = None
) -> DataFrame:
    """Tick records whose log-append time is at or after now - retention.

    What is retained is written to ``log`` under ``folder``, by default a new one, and the next offset
    of every partition, also of those that lose all records, to ``next_offsets``.

    The filter is on a plain column, so it reaches the Parquet scan as a
    pushed predicate and row groups wholly older than the cut-off are skipped.
    """
    cutoff = F.timestamp_micros(F.lit(_epoch_us(now) - micros(retention)))
    folder = folder or job_folder(spark, "retained-ticks")
    log(spark, data_dir, "price_ticks", where=F.col("timestamp") >= cutoff).write.parquet(f"{folder}/log")
    retained_next_offsets(spark, data_dir).write.parquet(f"{folder}/next_offsets")
    return spark.read.parquet(f"{folder}/log")


def _epoch_us(value: str) -> int:
    import datetime as dt

    t = dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


def retained_next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset per partition of the tick log, to keep beside a retained log
    so that appends continue at the right offset even when every record of a
    partition has expired."""
    t = raw_log(spark, data_dir, "price_ticks")
    return t.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.
_DAY = "CAST(make_timestamp(CAST(floor(epoch_us(ts) / 86400000000) AS BIGINT) * 86400000000) AS DATE)"

PRICE_MOVING_AVERAGE_SQL = """
WITH t AS (SELECT DISTINCT * FROM price_ticks WHERE price IS NOT NULL)
SELECT partition, "offset", symbol, ts, price, avg(price) OVER w AS avg_price, count(price) OVER w AS ticks
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""

PRICE_DAILY_MIN_MAX_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM price_ticks WHERE price IS NOT NULL)
SELECT {_DAY} AS day, symbol, min(price) AS low, max(price) AS high, count(*) AS ticks FROM t GROUP BY ALL
"""

DAILY_TOP_GAINERS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM price_ticks WHERE price IS NOT NULL),
d AS (
  SELECT {_DAY} AS day, symbol, arg_min(price, (ts, partition, "offset")) AS open,
         arg_max(price, (ts, partition, "offset")) AS close
  FROM t GROUP BY ALL
),
r AS (SELECT *, close - open AS gain, row_number() OVER (PARTITION BY day ORDER BY close - open DESC, symbol) AS rn
      FROM d)
SELECT day, CAST(rn AS INTEGER) AS rank, symbol, open, close, gain FROM r WHERE rn <= 10
"""

RETAIN_LOG_BY_AGE_SQL = """
SELECT DISTINCT * FROM price_ticks WHERE timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 7 DAY
"""

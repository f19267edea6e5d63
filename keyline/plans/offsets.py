"""Replay, position and audit jobs over the score log and reader positions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import MICROS, at, bucket_start
from keyline.operators.offsets import bounds, read_from, resolve_start
from keyline.plans.common import log, raw_log
from keyline.session import job_folder
from keyline.sources.logs import TOPICS, read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return log(spark, data_dir, "score_events")


def _score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and end offset per partition; copies of a record cannot change them."""
    return bounds(raw_log(spark, data_dir, "score_events")).drop("records")


def partition_scan(spark: SparkSession, data_dir: str, partitions: list[int] | None = None) -> DataFrame:
    """Only the assigned partitions of the score log.

    The list becomes a literal ``IN`` filter, which reaches the Parquet scan
    as a pushed predicate.  Without a list the two smallest partition numbers
    present are assigned (a two-row lookup).
    """
    if partitions is None:
        first = read_table(spark, data_dir, "score_events").select("partition").distinct().orderBy("partition").limit(2)
        partitions = [r["partition"] for r in first.collect()]
    return log(spark, data_dir, "score_events", where=F.col("partition").isin(partitions))


def offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest offset per partition, with record count and gaps."""
    b = bounds(_scores(spark, data_dir))
    return b.select(
        "topic",
        "partition",
        F.col("earliest").alias("min_offset"),
        (F.col("end") - 1).alias("max_offset"),
        "records",
        (F.col("end") - F.col("earliest") - F.col("records")).alias("gaps"),
    )


def replay_from_offset(spark: SparkSession, data_dir: str, n: int = 10, on_invalid: str = "earliest") -> DataFrame:
    """Records from offset n of every partition; an invalid n follows the reset policy."""
    starts = resolve_start(_score_bounds(spark, data_dir), F.lit(n).cast("long"), on_invalid)
    return read_from(_scores(spark, data_dir), starts)


def save_positions(starts: DataFrame, store: str, group_id: str) -> None:
    """Append each partition's ``start`` to the committed positions kept in the folder ``store``."""
    _commit_positions(starts.select(F.lit(group_id).alias("group_id"), "topic", "partition", F.col("start").alias("offset")), store)


def _commit_positions(rows: DataFrame, store: str) -> None:
    rows.withColumn("committed_at", F.current_timestamp()).write.parquet(f"{store}/consumer_positions-{uuid.uuid4().hex}.parquet")


def _seek(spark: SparkSession, data_dir: str, starts: DataFrame, store: str | None, group_id: str) -> DataFrame:
    """Save ``starts`` as the group's positions, then read from what is saved."""
    store = store or job_folder(spark, "positions")
    save_positions(starts, store, group_id)
    return replay_from_positions(spark, data_dir, group_id, store=store)


def replay_from_beginning(
    spark: SparkSession, data_dir: str, store: str | None = None, group_id: str = "replay-tool"
) -> DataFrame:
    """Every retained record, read again from each partition's earliest offset.

    The new positions are saved in ``store``, or a new folder, before reading.
    """
    starts = _score_bounds(spark, data_dir).withColumn("start", F.col("earliest"))
    return _seek(spark, data_dir, starts, store, group_id)


def end_positions_at(s: DataFrame, seek_time: str) -> DataFrame:
    """Each partition's end at seek time: 1 + largest offset appended by then,
    or its earliest offset when nothing was."""
    t = at(seek_time)
    return s.groupBy("topic", "partition").agg(
        F.coalesce(F.max(F.when(F.col("timestamp") <= t, F.col("offset"))) + 1, F.min("offset")).alias("start")
    )


def replay_from_end(
    spark: SparkSession,
    data_dir: str,
    seek_time: str = "2026-02-16 00:00",
    store: str | None = None,
    group_id: str = "replay-tool",
) -> DataFrame:
    """Only records appended after the seek: the end positions are saved first, then read from."""
    starts = end_positions_at(raw_log(spark, data_dir, "score_events"), seek_time)
    return _seek(spark, data_dir, starts, store, group_id)


def committed(positions: DataFrame) -> DataFrame:
    """Latest commit per group, topic and partition (by time, ties to the greater offset)."""
    p = positions.dropDuplicates()
    latest = p.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("offset", "committed_at"), F.struct("committed_at", "offset")).alias("c")
    )
    return latest.select("group_id", "topic", "partition", "c.offset", "c.committed_at")


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return committed(read_table(spark, data_dir, "consumer_positions"))


def replay_from_positions(
    spark: SparkSession, data_dir: str, group_id: str = "replay-tool", store: str | None = None
) -> DataFrame:
    """Records from each partition's committed position; missing or invalid → earliest.

    Positions are those in ``store``, by default the data folder itself.
    """
    pos = committed(read_table(spark, store or data_dir, "consumer_positions")).where(F.col("group_id") == group_id)
    pos = pos.select("topic", "partition", F.col("offset").alias("_pos"))
    starts = _score_bounds(spark, data_dir).join(pos, ["topic", "partition"], "left")
    return read_from(_scores(spark, data_dir), resolve_start(starts, F.col("_pos"), "earliest"))


CONSUMED = ["text_lines", "post_log", "score_events", "launch_events"]


def target_offsets(spark: SparkSession, data_dir: str, target: str | int) -> DataFrame:
    """Where ``target`` lies in every partition of the consumed logs: ``topic``, ``partition`` and ``new_offset``.

    A UTC time stands for the smallest offset of all records appended then or later, in whatever order
    their times are, or for the end when there is none.  An offset outside the log stands for its earliest record.
    """
    found = None
    for table in CONSUMED:
        records = raw_log(spark, data_dir, table)
        since = F.lit(None).cast("long")
        if isinstance(target, str) and target not in ("earliest", "latest"):
            since = F.when(F.col("timestamp") >= at(target), F.col("offset"))
        ends = records.groupBy("topic", "partition").agg(F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end"), F.min(since).alias("since"))
        found = ends if found is None else found.unionByName(ends)
    earliest, end = F.col("earliest"), F.col("end")
    if isinstance(target, int):
        new = F.when(F.lit(target).between(earliest, end), F.lit(target).cast("long")).otherwise(earliest)
    else:
        new = {"earliest": earliest, "latest": end}.get(target, F.coalesce("since", "end"))
    return found.select("topic", "partition", new.alias("new_offset"))


def reset_group_positions(
    spark: SparkSession, data_dir: str, target: str | int = "2026-02-16 00:00", store: str | None = None
) -> DataFrame:
    """Move every reader group to ``target`` (a UTC time, 'earliest', 'latest' or an offset) in all topics that it reads.

    The new positions are committed in ``store``, by default a new folder, where the groups' next readers start from them.
    """
    store = store or job_folder(spark, "positions")
    before = read_table(spark, data_dir, "consumer_positions")
    readers = before.select("group_id", "topic").distinct()
    old = committed(before).select("group_id", "topic", "partition", F.col("offset").alias("old_offset"))
    moved = readers.join(target_offsets(spark, data_dir, target), "topic").join(old, ["group_id", "topic", "partition"], "left")
    path = f"{store}/reset-{uuid.uuid4().hex}.parquet"
    moved.select("group_id", "topic", "partition", "old_offset", "new_offset").write.parquet(path)
    moved = spark.read.parquet(path)
    _commit_positions(moved.select("group_id", "topic", "partition", F.col("new_offset").alias("offset")), store)
    return moved


def producer_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends, errors, timeouts and retries of the score producer per hour, and how many of the events sent have landed."""
    hour = bucket_start("sent_at", MICROS["h"]).alias("window_start")
    counts = {
        "sends": F.count("*"),
        "errors": F.count_if(F.col("outcome") == "error"),
        "timeouts": F.count_if(F.col("outcome") == "timeout"),
        "retries": F.count_if(F.col("attempt") > 1),
    }
    # One row per hour and event: an event may be sent in two hours, and sends without an id share a row.
    sends = read_table(spark, data_dir, "send_receipts").dropDuplicates()
    events = sends.groupBy(hour, "event_id").agg(*[count.alias(name) for name, count in counts.items()])
    landed = raw_log(spark, data_dir, "score_events", where=F.col("event_id").isNotNull()).select(F.col("event_id").alias("_landed")).distinct()
    # Sends without an id match nothing, so they stay out of the join's shuffle.
    known = events.where("event_id is not null").join(landed, F.col("event_id") == F.col("_landed"), "left")
    every = known.unionByName(events.where("event_id is null"), allowMissingColumns=True)
    hours = every.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in counts], F.count("event_id").alias("events"), F.count("_landed").alias("landed")
    )
    rates = (F.col("errors") / F.col("sends")).alias("error_rate"), (F.col("retries") / F.col("sends")).alias("retry_rate")
    return hours.select("window_start", *counts, *rates, "events", "landed")


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset (largest + 1) of every partition of the platform's consumed logs."""
    ends = None
    for table in CONSUMED:
        e = raw_log(spark, data_dir, table).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
        ends = e if ends is None else ends.unionByName(e)
    return ends


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current offset, log-end offset and lag per reader group and partition."""
    c = committed(read_table(spark, data_dir, "consumer_positions"))
    ends = log_end_offsets(spark, data_dir)
    known = F.col("topic").isin(list(TOPICS[t] for t in CONSUMED))
    j = c.join(ends, ["topic", "partition"], "left")
    end = F.when(known, F.coalesce(F.col("log_end_offset"), F.lit(0))).otherwise(F.col("log_end_offset"))
    return j.select(
        "group_id",
        "topic",
        "partition",
        F.col("offset").alias("current_offset"),
        end.alias("log_end_offset"),
        (end - F.col("offset")).alias("lag"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and acknowledged versus landed, per event id: lost, duplicated, unacknowledged."""
    receipts = read_table(spark, data_dir, "send_receipts").dropDuplicates().where(F.col("event_id").isNotNull())
    sent = receipts.groupBy("event_id").agg(F.count(F.when(F.col("outcome") == "acked", 1)).alias("acked"))
    landed = (
        _scores(spark, data_dir).where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias("landed"))
    )
    j = sent.join(landed, "event_id", "full")
    acked = F.coalesce(F.col("acked"), F.lit(0)).cast("long")
    got = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    status = (
        F.when((acked > 0) & (got == 0), F.lit("lost"))
        .when(got > 1, F.lit("duplicated"))
        .when((acked == 0) & (got >= 1), F.lit("unacknowledged"))
        .when((got == 1) & (acked >= 1), F.lit("ok"))
        .otherwise(F.lit("never_sent"))
    )
    return j.select("event_id", acked.alias("acked"), got.alias("landed"), status.alias("status"))


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.
_BOUNDS = """
WITH s AS (SELECT DISTINCT * FROM score_events),
b AS (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS "end", count(*) AS records
      FROM s GROUP BY ALL)
"""

OFFSET_RANGE_SQL = _BOUNDS + """
SELECT topic, partition, earliest AS min_offset, "end" - 1 AS max_offset, records, "end" - earliest - records AS gaps
FROM b
"""

REPLAY_FROM_OFFSET_SQL = _BOUNDS + """
SELECT s.* FROM s JOIN b USING (topic, partition)
WHERE s."offset" >= CASE WHEN 10 BETWEEN b.earliest AND b."end" THEN 10 ELSE b.earliest END
"""

REPLAY_FROM_BEGINNING_SQL = "SELECT DISTINCT * FROM score_events"

REPLAY_FROM_END_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_events),
e AS (SELECT topic, partition,
             coalesce(max("offset") FILTER (WHERE timestamp <= TIMESTAMPTZ '2026-02-16 00:00:00+00') + 1,
                      min("offset")) AS start
      FROM s GROUP BY ALL)
SELECT s.* FROM s JOIN e USING (topic, partition) WHERE s."offset" >= e.start
"""

COMMITTED_POSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM consumer_positions)
SELECT group_id, topic, partition, arg_max("offset", (committed_at, "offset")) AS "offset",
       max(committed_at) AS committed_at
FROM p GROUP BY ALL
"""

REPLAY_FROM_POSITIONS_SQL = _BOUNDS + f""",
c AS ({COMMITTED_POSITIONS_SQL}),
pos AS (SELECT partition, "offset" AS pos FROM c WHERE group_id = 'replay-tool' AND topic = 'score-events')
SELECT s.* FROM s JOIN b USING (topic, partition) LEFT JOIN pos USING (partition)
WHERE s."offset" >= CASE WHEN pos BETWEEN b.earliest AND b."end" THEN pos ELSE b.earliest END
"""

CONSUMER_LAG_SQL = f"""
WITH c AS ({COMMITTED_POSITIONS_SQL}),
e AS (
  SELECT topic, partition, max("offset") + 1 AS log_end_offset FROM text_lines GROUP BY ALL
  UNION ALL SELECT topic, partition, max("offset") + 1 FROM post_log GROUP BY ALL
  UNION ALL SELECT topic, partition, max("offset") + 1 FROM score_events GROUP BY ALL
  UNION ALL SELECT topic, partition, max("offset") + 1 FROM launch_events GROUP BY ALL
)
SELECT c.group_id, c.topic, c.partition, c."offset" AS current_offset, coalesce(e.log_end_offset, 0) AS log_end_offset,
       coalesce(e.log_end_offset, 0) - c."offset" AS lag
FROM c LEFT JOIN e USING (topic, partition)
"""

DELIVERY_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM send_receipts WHERE event_id IS NOT NULL),
a AS (SELECT event_id, count(*) FILTER (WHERE outcome = 'acked') AS acked FROM r GROUP BY 1),
l AS (SELECT event_id, count(*) AS landed FROM (SELECT DISTINCT * FROM score_events) s
      WHERE event_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(a.event_id, l.event_id) AS event_id, coalesce(acked, 0) AS acked, coalesce(landed, 0) AS landed
      FROM a FULL OUTER JOIN l ON a.event_id = l.event_id)
SELECT event_id, acked, landed,
       CASE WHEN acked > 0 AND landed = 0 THEN 'lost' WHEN landed > 1 THEN 'duplicated'
            WHEN acked = 0 AND landed >= 1 THEN 'unacknowledged' WHEN landed = 1 AND acked >= 1 THEN 'ok'
            ELSE 'never_sent' END AS status
FROM j
"""

RESET_GROUP_POSITIONS_SQL = """
WITH l AS (
  SELECT topic, partition, "offset", timestamp FROM text_lines UNION ALL SELECT topic, partition, "offset", timestamp FROM post_log
  UNION ALL SELECT topic, partition, "offset", timestamp FROM score_events
  UNION ALL SELECT topic, partition, "offset", timestamp FROM launch_events
),
b AS (
  SELECT topic, partition,
         coalesce(min("offset") FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-02-16 00:00:00+00'), max("offset") + 1) AS new_offset
  FROM l GROUP BY 1, 2
),
c AS (
  SELECT group_id, topic, partition, arg_max("offset", (committed_at, "offset")) AS old_offset
  FROM consumer_positions GROUP BY 1, 2, 3
)
SELECT g.group_id, b.topic, b.partition, c.old_offset, b.new_offset
FROM (SELECT DISTINCT group_id, topic FROM consumer_positions) g JOIN b USING (topic)
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = b.topic AND c.partition = b.partition
"""

PRODUCER_HEALTH_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM send_receipts),
h AS (SELECT *, make_timestamp(CAST(floor(epoch_us(sent_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start FROM r)
SELECT window_start, count(*) AS sends, count(*) FILTER (WHERE outcome = 'error') AS errors,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts, count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE outcome = 'error') / count(*) AS error_rate,
       count(*) FILTER (WHERE attempt > 1) / count(*) AS retry_rate, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_id IN (SELECT event_id FROM score_events WHERE event_id IS NOT NULL)) AS landed
FROM h GROUP BY 1
"""

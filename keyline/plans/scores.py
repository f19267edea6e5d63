"""Jobs over the score stream: enrichment joins, retry de-duplication,
per-player folds, event-time windows, sessions, lateness and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.time import MICROS, at, bucket, bucket_start, micros
from keyline.operators.scans import running
from keyline.plans.common import ARRIVAL, arrival, log
from keyline.plans.leaderboard import games, scores_with_player_versions
from keyline.session import job_folder
from keyline.streaming.store import Keyed, TableStore

SCORE_COLUMNS = ["topic", "partition", "offset", "timestamp", "event_id", "player_id", "product_id", "score", "ts"]


def scores_with_players(spark: SparkSession, data_dir: str, keep_unmatched: bool = False) -> DataFrame:
    """Scores enriched with the player's name as of each record's log time.

    Inner by default: records without a live player at that time are dropped;
    with ``keep_unmatched`` every record stays, with a null name.
    """
    j = scores_with_player_versions(spark, data_dir)
    if not keep_unmatched:
        j = j.where(F.col("player.name").isNotNull())
    return j.select(
        "partition", "offset", "event_id", "player_id",
        F.col("player.name").alias("player_name"), "product_id", "score", "timestamp",
    )


def scores_with_players_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_with_players(spark, data_dir, keep_unmatched=True)


def scores_with_games(spark: SparkSession, data_dir: str, keep_unmatched: bool = False) -> DataFrame:
    """Scores looked up in the game catalogue."""
    s = log(spark, data_dir, "score_events")
    g = games(spark, data_dir).select(F.col("id").alias("_gid"), F.col("name").alias("game_name"))
    j = s.join(g, s.product_id == g._gid, "left" if keep_unmatched else "inner")
    cols = ["partition", "offset", "player_id", "product_id", "game_name"]
    if keep_unmatched:
        cols.append(F.col("_gid").isNotNull().alias("known"))
    return j.select(*cols, "score")


def scores_with_games_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_with_games(spark, data_dir, keep_unmatched=True)


def dedupe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the copies a producer retry created: first record per event id by arrival.

    Records without an event id cannot be matched and are all kept.
    """
    s = log(spark, data_dir, "score_events")
    return dedupe_by_id(s)


def dedupe_by_id(s: DataFrame) -> DataFrame:
    firsts = s.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min_by(F.struct(*SCORE_COLUMNS), arrival()).alias("r")
    )
    return firsts.select("r.*").unionByName(s.where(F.col("event_id").isNull()).select(*SCORE_COLUMNS))


def player_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and game: plays, scored plays, total, best and latest score."""
    s = log(spark, data_dir, "score_events", where=F.col("player_id").isNotNull())
    scored = F.col("score").isNotNull()
    return s.groupBy("player_id", "product_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("score").alias("scored"),
        F.sum("score").alias("total"),
        F.max("score").alias("best"),
        F.max_by(F.col("score"), F.when(scored, arrival())).alias("last_score"),
    )


def personal_bests(spark: SparkSession, data_dir: str, bucket_us: int = MICROS["d"]) -> DataFrame:
    """Each record that beats every earlier score of its player in its game."""
    s = log(spark, data_dir, "score_events", where=F.col("player_id").isNotNull() & F.col("score").isNotNull())
    r = running(
        s,
        by=["player_id", "product_id"],
        order=[F.col(c) for c in ARRIVAL],
        bucket=bucket("timestamp", bucket_us),
        value=F.col("score"),
        how="max",
        out="previous_best",
        inclusive=False,
    )
    best = F.col("previous_best").isNull() | (F.col("score") > F.col("previous_best"))
    return r.where(best).select("partition", "offset", "player_id", "product_id", "score", "previous_best")


def hourly_game_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per game and tumbling event-time hour: records, scored records, total and best.

    The windows are written as a store under ``folder``, by default a new one, and returned as read back.
    """
    folder = folder or job_folder(spark, "hourly-windows")
    materialize_hourly_windows(spark, data_dir, folder)
    return read_window_store(spark, folder)


def hourly_windows(s: DataFrame) -> DataFrame:
    w = F.window("ts", "1 hour")
    agg = s.groupBy(w.alias("w"), "product_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("score").alias("scored"),
        F.sum("score").alias("total"),
        F.max("score").alias("best"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "product_id", "records", "scored", "total", "best",
    )


def hourly_scores_fetch(
    spark: SparkSession,
    data_dir: str,
    product_id: int = 100042,
    start: str = "2026-02-09 00:00",
    end: str = "2026-02-10 00:00",
    store: DataFrame | None = None,
) -> DataFrame:
    """One game's hourly windows with start <= window_start <= end, from the window store, which is written first if none is given."""
    windows = store if store is not None else hourly_game_scores(spark, data_dir)
    return windows.where(
        (F.col("product_id") == F.lit(product_id))
        & (F.col("window_start") >= at(start))
        & (F.col("window_start") <= at(end))
    )


def materialize_hourly_windows(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the hourly window store in order of game and start, so that Parquet's
    statistics lead a fetch of one game's time range to the few files that hold it."""
    windows = hourly_windows(log(spark, data_dir, "score_events"))
    order = ["product_id", "window_start"]
    windows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(out_dir)


def read_window_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The materialized hourly windows, with the job's column order."""
    return spark.read.parquet(out_dir).select(
        "window_start", "window_end", F.col("product_id").cast("long").alias("product_id"),
        "records", "scored", "total", "best",
    )


def score_sessions(spark: SparkSession, data_dir: str, gap: str = "30m") -> DataFrame:
    """Activity sessions per player: records no more than ``gap`` apart share a session.

    Records of a player in the same ``gap``-wide stretch of time always share a
    session, so they are first added up, on the map side too.  What is ordered
    per player is one row for each such stretch, a number that the time span
    bounds and not the player's records.
    """
    g = micros(gap)
    s = log(spark, data_dir, "score_events", where=F.col("player_id").isNotNull())
    cells = s.groupBy("player_id", bucket("ts", g).alias("_cell")).agg(
        F.unix_micros(F.min("ts")).alias("_first"), F.unix_micros(F.max("ts")).alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.max("score").alias("_best"),
    )
    w = Window.partitionBy("player_id").orderBy("_cell")
    before = F.lag("_last").over(w)
    opens = cells.withColumn("_open", F.when(before.isNull() | (F.col("_first") - before > F.lit(g)), F.col("_first")))
    started = opens.withColumn("_start", F.max("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return started.groupBy("player_id", "_start").agg(
        F.max("_last").alias("_end"), F.sum("_n").alias("records"), F.max("_best").alias("best")
    ).select(
        "player_id",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros(F.col("_end") + F.lit(g)).alias("session_end"),
        "records",
        "best",
    )


SESSIONS = Keyed(
    "player_id long, session_start timestamp, session_end timestamp, records long, best double", ["player_id"], ["session_start"]
)


def session_store(spark: SparkSession, folder: str) -> TableStore:
    """The stored sessions, in buckets of players and sorted by player and start."""
    return TableStore(spark, folder, {"sessions": SESSIONS})


def score_sessions_fetch(
    spark: SparkSession,
    data_dir: str,
    player_id: int = 46,
    start: str = "2026-02-09 00:00",
    end: str = "2026-02-23 00:00",
    store: TableStore | None = None,
) -> DataFrame:
    """One player's sessions that touch [start, end], whole, from the session store.

    The store is written first if none is given.  A fetch opens the files of the player's bucket alone.
    """
    if store is None:
        store = session_store(spark, job_folder(spark, "score-sessions"))
        store.commit(replace={"sessions": score_sessions(spark, data_dir)})
    touching = (F.col("session_start") <= at(end)) & (F.col("session_end") >= at(start))
    return store.read("sessions", (player_id,)).where(touching)


def late_score_labels(
    spark: SparkSession, data_dir: str, grace: str = "10m", offsets_per_bucket: int = 1 << 16
) -> DataFrame:
    """Label each record in order, out of order, or too late for its hourly window."""
    s = with_high(log(spark, data_dir, "score_events"), offsets_per_bucket)
    ended = window_end("ts", MICROS["h"])
    label = (
        F.when(F.col("high").isNull() | (F.unix_micros("ts") >= F.col("high")), F.lit("in_order"))
        .when(F.col("high") < ended + F.lit(micros(grace)), F.lit("out_of_order"))
        .otherwise(F.lit("too_late"))
    )
    return s.select("partition", "offset", "ts", bucket_start("ts", MICROS["h"]).alias("window_start"), label.alias("label"))


def with_high(records: DataFrame, offsets_per_bucket: int = 1 << 16) -> DataFrame:
    """Add ``high``, the largest event time (in microseconds) among earlier records of
    the same log partition: a bucketed running maximum over offset ranges."""
    return running(
        records,
        by=["topic", "partition"],
        order=[F.col("offset")],
        bucket=F.floor(F.col("offset") / F.lit(offsets_per_bucket)).cast("long"),
        value=F.unix_micros("ts"),
        how="max",
        out="high",
        inclusive=False,
    )


def window_end(ts: str, size_us: int) -> F.Column:
    """End, in microseconds, of the window of ``size_us`` that holds ``ts``."""
    return (bucket(ts, size_us) + 1) * F.lit(size_us)


def _nearest_rank(n: F.Column, q: int) -> F.Column:
    """ceil(q / 100 * n) in integer arithmetic."""
    return F.floor((n * q + 99) / 100).cast("long")


def score_p99_hourly(spark: SparkSession, data_dir: str, bins: float = 256.0) -> DataFrame:
    """Exact nearest-rank 99th percentile of scores per game and hour.

    Scores are counted per distinct value, which collapses ties on the map side,
    and the values are put into bins by their logarithm.  The totals of a group's
    bins tell which bin holds the wanted rank, and only the values of that bin are
    ranked.  ``bins`` is their number for each e-fold of score; it changes how much
    is sorted, not the result.
    """
    keys = ["window_start", "product_id"]
    s = log(spark, data_dir, "score_events", where=F.col("score").isNotNull()).select(
        bucket_start("ts", MICROS["h"]).alias("window_start"), "product_id", "score"
    )
    # The bin rises with the score; adding zero makes -0.0 and 0.0 the same bin.
    place = F.rint(F.signum("score") * F.log1p(F.abs("score")) * F.lit(bins)) + F.lit(0.0)
    counts = s.groupBy(*keys, "score").agg(F.count(F.lit(1)).alias("c")).withColumn("_bin", place)
    group = Window.partitionBy(*keys)
    totals = counts.groupBy(*keys, "_bin").agg(F.sum("c").alias("_c"))
    totals = totals.withColumn("n", F.sum("_c").over(group)).withColumn("_rank", _nearest_rank(F.col("n"), 99))
    upto = F.sum("_c").over(group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0))
    totals = totals.withColumn("_before", upto - F.col("_c"))
    wanted = totals.where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_c")))
    wanted = wanted.select(*[F.col(c).alias(f"_w{c}") for c in (*keys, "_bin")], "n", (F.col("_rank") - F.col("_before")).alias("_rank"))

    same = [F.col(c).eqNullSafe(F.col(f"_w{c}")) for c in (*keys, "_bin")]
    upto = F.sum("c").over(group.orderBy("score").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.join(wanted, same).withColumn("_upto", upto)
    hit = ranked.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("c") < F.col("_rank")))
    return hit.select("window_start", "product_id", "n", F.col("score").alias("p99"))


def score_p99_hourly_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 99th percentile per game and hour from a mergeable quantile sketch."""
    s = log(spark, data_dir, "score_events", where=F.col("score").isNotNull())
    return s.groupBy(bucket_start("ts", MICROS["h"]).alias("window_start"), "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("score", 0.99, accuracy).alias("p99")
    )


# Reference SQL (DuckDB dialect) for the jobs above, written the plain way
# (pairwise lookups, whole-key windows); the tests compare the jobs with it.
_HOUR = "CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT)"

SCORES_WITH_PLAYERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_events),
p AS (SELECT DISTINCT * FROM player_changes),
v AS (
  SELECT s.partition, s."offset", any_value(s.event_id) AS event_id, any_value(s.player_id) AS player_id,
         any_value(s.product_id) AS product_id, any_value(s.score) AS score, any_value(s.timestamp) AS timestamp,
         arg_max_null(p.name, (p.timestamp, p.partition, p."offset")) AS player_name
  FROM s LEFT JOIN p ON p.id = s.player_id AND p.timestamp <= s.timestamp
  GROUP BY s.partition, s."offset"
)
SELECT partition, "offset", event_id, player_id, player_name, product_id, score, timestamp FROM v
"""
SCORES_WITH_PLAYERS_INNER_SQL = SCORES_WITH_PLAYERS_SQL + " WHERE player_name IS NOT NULL"

SCORES_WITH_GAMES_SQL = """
SELECT s.partition, s."offset", s.player_id, s.product_id, g.name AS game_name, s.score
FROM (SELECT DISTINCT * FROM score_events) s JOIN games g ON g.id = s.product_id
"""

SCORES_WITH_GAMES_LEFT_SQL = """
SELECT s.partition, s."offset", s.player_id, s.product_id, g.name AS game_name, g.id IS NOT NULL AS known, s.score
FROM (SELECT DISTINCT * FROM score_events) s LEFT JOIN games g ON g.id = s.product_id
"""

DEDUPE_SCORES_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_events)
SELECT * FROM s WHERE event_id IS NULL
UNION ALL
SELECT * FROM s WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY timestamp, partition, "offset") = 1
"""

PLAYER_GAME_STATS_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_events WHERE player_id IS NOT NULL)
SELECT player_id, product_id, count(*) AS plays, count(score) AS scored, sum(score) AS total, max(score) AS best,
       arg_max(score, (timestamp, partition, "offset")) FILTER (WHERE score IS NOT NULL) AS last_score
FROM s GROUP BY 1, 2
"""

PERSONAL_BESTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_events WHERE player_id IS NOT NULL AND score IS NOT NULL),
r AS (
  SELECT *, max(score) OVER (PARTITION BY player_id, product_id ORDER BY timestamp, partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
  FROM s
)
SELECT partition, "offset", player_id, product_id, score, previous_best FROM r
WHERE previous_best IS NULL OR score > previous_best
"""

HOURLY_GAME_SCORES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM score_events)
SELECT make_timestamp({_HOUR} * 3600000000) AS window_start,
       make_timestamp(({_HOUR} + 1) * 3600000000) AS window_end,
       product_id, count(*) AS records, count(score) AS scored, sum(score) AS total, max(score) AS best
FROM s GROUP BY ALL
"""

HOURLY_SCORES_FETCH_SQL = f"""
SELECT * FROM ({HOURLY_GAME_SCORES_SQL}) w
WHERE product_id = 100042
  AND window_start BETWEEN TIMESTAMP '2026-02-09 00:00:00' AND TIMESTAMP '2026-02-10 00:00:00'
"""

SCORE_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_events WHERE player_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS opens
  FROM s WINDOW w AS (PARTITION BY player_id ORDER BY ts, partition, "offset")
),
h AS (
  SELECT *, sum(opens) OVER (PARTITION BY player_id ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT player_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS records, max(score) AS best
FROM h GROUP BY player_id, sid
"""

SCORE_SESSIONS_FETCH_SQL = f"""
SELECT * FROM ({SCORE_SESSIONS_SQL}) s
WHERE player_id = 46 AND session_start <= TIMESTAMP '2026-02-23 00:00:00' AND session_end >= TIMESTAMP '2026-02-09 00:00:00'
"""

LATE_SCORE_LABELS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM score_events),
r AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM s
)
SELECT partition, "offset", ts, make_timestamp({_HOUR} * 3600000000) AS window_start,
       CASE WHEN high IS NULL OR ts >= high THEN 'in_order'
            WHEN epoch_us(high) < ({_HOUR} + 1) * 3600000000 + 600000000 THEN 'out_of_order'
            ELSE 'too_late' END AS label
FROM r
"""

SCORE_P99_HOURLY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM score_events WHERE score IS NOT NULL),
g AS (SELECT make_timestamp({_HOUR} * 3600000000) AS window_start, product_id, score FROM s),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, product_id ORDER BY score) AS rn,
         count(*) OVER (PARTITION BY window_start, product_id) AS n
  FROM g
)
SELECT window_start, product_id, n, score AS p99 FROM r WHERE rn = (99 * n + 99) // 100
"""

"""Who plays, for how long they stay, and what else they play.

Both jobs look at which players did something, not how often, so they read the logs as landed: a
repeated record changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.time import MICROS, MONDAY_ORIGIN_US, bucket_start
from keyline.plans.common import raw_log


def player_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the players who first appeared in a week were active again in each later one.

    A launch or a score makes a player active in the UTC week, from Monday on, of its event time.  Weeks in
    which nobody of a cohort was active have no row.
    """
    known = F.col("player_id").isNotNull()
    logs = [raw_log(spark, data_dir, name, where=known).select("player_id", "ts") for name in ("launch_events", "score_events")]
    week = bucket_start("ts", 7 * MICROS["d"], MONDAY_ORIGIN_US)
    # A player's weeks are few, and each task reduces them before the shuffle, the only one over players.
    players = logs[0].unionByName(logs[1]).groupBy("player_id").agg(F.collect_set(week).alias("weeks"))
    active = players.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # All of a cohort are active in its own week.
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("players", size).select("cohort_week", "week", "players", "active", (F.col("active") / F.col("players")).alias("share"))


def games_played_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every game the k games whose players overlap most with its own.

    ``similarity`` is the number of players of both games over that of either.  Ties go to the lower game id.
    """
    launches = raw_log(spark, data_dir, "launch_events", where=F.col("player_id").isNotNull())
    played = launches.groupBy("player_id").agg(F.sort_array(F.collect_set("product_id")).alias("games"))
    # Most players know few games, and many know the same ones: each set of games is paired once.
    sets = played.groupBy("games").agg(F.count(F.lit(1)).alias("players"))
    first = sets.select("players", "games", F.posexplode("games").alias("place", "product_id"))
    rest = F.slice("games", F.col("place") + 1, F.size("games"))
    # A game is paired with itself too, which counts its players.  From here on there is one row per pair of games.
    pairs = first.select("players", "product_id", F.explode(rest).alias("other_id")).groupBy("product_id", "other_id").agg(F.sum("players").alias("shared"))
    mirrored = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    same = F.col("product_id") == F.col("other_id")
    both = pairs.select("shared", F.inline(F.when(same, F.slice(mirrored, 1, 1)).otherwise(mirrored)))
    for game, total in ("other_id", "_others"), ("product_id", "_own"):
        both = both.withColumn(total, F.max(F.when(same, F.col("shared"))).over(Window.partitionBy(game)))
    either = F.col("_own") + F.col("_others") - F.col("shared")
    # Doubles can't tell the closest fractions apart once games have some hundred million players; these decimals can.
    exact = F.col("shared").cast("decimal(24,12)") / either.cast("decimal(12,0)")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(exact.desc(), F.col("other_id")))
    ranked = both.where(~same).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "other_id", "shared", (F.col("shared") / either).alias("similarity"))


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.
PLAYER_RETENTION_WEEKLY_SQL = """
WITH a AS (
  SELECT DISTINCT player_id, CAST(date_trunc('week', ts) AS TIMESTAMP) AS week
  FROM (SELECT player_id, ts FROM launch_events UNION ALL SELECT player_id, ts FROM score_events) WHERE player_id IS NOT NULL
),
c AS (SELECT player_id, min(week) AS cohort_week FROM a GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS players FROM c GROUP BY 1)
SELECT cohort_week, week, players, count(*) AS active, count(*) / players AS share
FROM a JOIN c USING (player_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, players
"""

GAMES_PLAYED_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT player_id, product_id FROM launch_events WHERE player_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS players FROM p GROUP BY 1),
s AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS shared
  FROM p a JOIN p b ON a.player_id = b.player_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
f AS (
  SELECT s.*, shared / (x.players + y.players - shared) AS similarity
  FROM s JOIN n x ON x.product_id = s.product_id JOIN n y ON y.product_id = s.other_id
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id) AS rank, other_id, shared, similarity
FROM f QUALIFY rank <= 10
"""

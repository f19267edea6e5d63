"""The post (tweet) pipeline: decoding, typed ingest, dead letters, the
entity-sentiment job and its satellites, export, routing and size retention.

Posts arrive as UTF-8 JSON objects with UpperCamelCase fields (CreatedAt, Id,
Lang, Retweet, Text, Username).  Field names match exactly; a field of the
wrong JSON type reads as null, except that a quoted integer is accepted for
CreatedAt and Id.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import json as J
from keyline.functions.text import ascii_words, is_utf8, mentions, utf8
from keyline.functions.time import MICROS, bucket
from keyline.operators.records import branch
from keyline.operators.scans import running
from keyline.plans.common import ARRIVAL, log
from keyline.session import job_folder

# Entities the sentiment job reports on, case-sensitive.
DEFAULT_ENTITIES = ["crypt", "ethereum"]
# Sentiment lexicon of the default scorer, matched case-insensitively.
POSITIVE_WORDS = ["gain", "bull", "moon", "good", "great", "strong", "win", "up"]
NEGATIVE_WORDS = ["loss", "bear", "dump", "bad", "weak", "scam", "crash", "down"]

POST_FIELDS = ["created_at", "id", "lang", "retweet", "text", "username"]


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw post log with key and value decoded from UTF-8 (U+FFFD for bad bytes)."""
    p = log(spark, data_dir, "post_log")
    return p.select("topic", "partition", "offset", "timestamp", utf8("key").alias("key"), utf8("value").alias("value"))


def parsed(posts_log: DataFrame) -> DataFrame:
    """Adds ``_v`` (the value as a VARIANT, null unless valid UTF-8 JSON) and ``_obj``."""
    return J.with_parsed(posts_log, F.when(is_utf8("value"), F.col("value").cast("string")))


_FIELD_NAMES = ["CreatedAt", "Id", "Lang", "Retweet", "Text", "Username"]
#: The names under which ``post_export`` writes the same fields.
_EXPORT_NAMES = ["createdAt", "id", "lang", "retweet", "text", "username"]


def typed_fields(v: Column, names: list[str] = _FIELD_NAMES) -> list[Column]:
    created, number, lang, retweet, text, username = names
    return [
        J.long_field(v, created, quoted=True).alias("created_at"),
        J.long_field(v, number, quoted=True).alias("id"),
        J.string_field(v, lang).alias("lang"),
        J.boolean_field(v, retweet).alias("retweet"),
        J.string_field(v, text).alias("text"),
        J.string_field(v, username).alias("username"),
    ]


def typed_posts(posts_log: DataFrame) -> DataFrame:
    """Log rows whose value is a JSON object, with the typed post fields added."""
    return parsed(posts_log).where("_obj").select("*", *typed_fields(F.col("_v"))).drop("_v", "_obj")


def post_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed posts with their log position; records that hold no JSON object go to the dead letters.

    Both are written under ``folder``, by default a new one, as ``output=posts`` and ``output=dead-letters``.
    """
    folder = folder or job_folder(spark, "post-ingest")
    read = parsed(log(spark, data_dir, "post_log"))
    output = F.when(F.col("_obj"), "posts").otherwise("dead-letters").alias("output")
    rows = read.select("partition", "offset", *typed_fields(F.col("_v")), F.when(~F.col("_obj"), F.col("value")).alias("raw"), output)
    rows.write.partitionBy("output").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).where("output = 'posts'").select("partition", "offset", *POST_FIELDS)


def classify(posts_log: DataFrame) -> DataFrame:
    """Every log row with its typed fields and ``reason`` (null for a usable post)."""
    p = parsed(posts_log).select("*", *typed_fields(F.col("_v")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.col("_obj"), F.lit("unparseable"))
        .when(F.col("lang").isNull() | F.col("retweet").isNull(), F.lit("incomplete"))
    )
    return p.withColumn("reason", reason).drop("_v", "_obj")


def post_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records the sentiment job cannot use, with the first failing reason."""
    c = classify(log(spark, data_dir, "post_log"))
    return c.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.when(F.col("reason") != "null", F.col("value")).alias("raw")
    )


def post_dead_letter_retry(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read the dead letters again, each field under the name that ``post_ingest`` reads or else the one that ``post_export`` writes.

    Letters with a language and a repost flag are 'recovered' and written as a post log of their own
    under ``folder``, from which the sentiment job can run.  The others stay 'dead' and go to ``quarantine`` there.
    """
    folder = folder or job_folder(spark, "post-retry")
    dead = classify(log(spark, data_dir, "post_log")).where("reason is not null").drop(*POST_FIELDS)
    again = parsed(dead)
    fields = zip(typed_fields(F.col("_v")), typed_fields(F.col("_v"), _EXPORT_NAMES), POST_FIELDS, strict=True)
    read = again.select(*dead.columns, "_obj", *[F.coalesce(first, second).alias(name) for first, second, name in fields])
    status = F.when(F.col("_obj") & F.col("lang").isNotNull() & F.col("retweet").isNotNull(), "recovered").otherwise("dead")
    kept = [F.when(F.col("status") == "recovered", F.col(name)).alias(name) for name in POST_FIELDS]
    read.withColumn("status", status).select(*dead.columns, "status", *kept).write.parquet(f"{folder}/letters")
    letters = spark.read.parquet(f"{folder}/letters")

    body = F.to_json(F.struct(*[F.col(name).alias(field) for name, field in zip(POST_FIELDS, _FIELD_NAMES, strict=True)]))
    recovered = letters.where("status = 'recovered'").withColumns({"topic": F.lit("tweets-retry"), "value": F.encode(body, "UTF-8")})
    recovered.select("topic", "partition", "offset", "timestamp", "key", "value").write.parquet(f"{folder}/post_log.parquet")
    letters.where("status = 'dead'").select("partition", "offset", "reason", F.col("value").alias("raw")).write.parquet(f"{folder}/quarantine")
    return letters.select("partition", "offset", "reason", "status", *POST_FIELDS)


def valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = classify(log(spark, data_dir, "post_log"))
    return c.where(F.col("reason").isNull()).drop("reason")


def identity_translation(text: Column, lang: Column) -> Column:
    """The default translator: text unchanged."""
    return text


def branch_and_translate(
    posts: DataFrame, translate: Callable[[Column, Column], Column] = identity_translation
) -> DataFrame:
    """Drop reposts, then split by language: English posts keep their log key,
    the others are re-keyed by user name and translated; the branches merge."""
    originals = posts.where(~F.col("retweet"))
    english, other = branch(originals, [F.col("lang") == "en", F.lit(True)])
    other = other.withColumn("key", F.encode(F.col("username"), "UTF-8")).withColumn(
        "text", translate(F.col("text"), F.col("lang"))
    )
    return english.unionByName(other)


def score_entities(
    posts: DataFrame,
    entities: Iterable[str] | Column = DEFAULT_ENTITIES,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """One row per post and mentioned entity with score, magnitude, salience.

    ``entities`` is a list of allowed words, or a column with each post's mentions.
    Written with array functions over each post's words, so it stays a
    stateless projection plus one explode: no shuffle, no Python.
    """
    pos = F.array(*[F.lit(w) for w in positive])
    neg = F.array(*[F.lit(w) for w in negative])
    words = ascii_words("text")
    p = F.size(F.filter(words, lambda w: F.array_contains(pos, F.lower(w))))
    n = F.size(F.filter(words, lambda w: F.array_contains(neg, F.lower(w))))
    if isinstance(entities, Column):
        hits = entities
    else:
        allowed = F.array(*[F.lit(e) for e in entities])
        hits = F.filter(words, lambda w: F.array_contains(allowed, w))
    scored = posts.select(
        "*",
        hits.alias("_hits"),
        p.alias("_p"),
        n.alias("_n"),
    ).where(F.size("_hits") > 0)
    exploded = scored.select("*", F.explode(F.array_distinct("_hits")).alias("entity"))
    mentions_of = F.size(F.filter("_hits", lambda w: w == F.col("entity")))
    total = F.col("_p") + F.col("_n")
    return exploded.select(
        *[c for c in posts.columns],
        "entity",
        F.when(total == 0, F.lit(0.0)).otherwise((F.col("_p") - F.col("_n")) / total).alias("sentiment_score"),
        total.cast("double").alias("sentiment_magnitude"),
        (mentions_of / F.size("_hits")).alias("salience"),
    )


SENTIMENT_COLUMNS = [
    "partition", "offset", "key", "created_at", "id", "entity", "text",
    "sentiment_score", "sentiment_magnitude", "salience",
]
REQUIRED = ["created_at", "id", "entity", "text", "sentiment_score", "sentiment_magnitude", "salience"]


def sentiment_records(
    spark: SparkSession,
    data_dir: str,
    entities: Iterable[str] = DEFAULT_ENTITIES,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
    translate: Callable[[Column, Column], Column] = identity_translation,
) -> DataFrame:
    """Entity-sentiment records with a ``refused`` flag for rows missing a required field."""
    merged = branch_and_translate(valid_posts(spark, data_dir), translate)
    scored = score_entities(merged, entities, positive, negative).select(*SENTIMENT_COLUMNS, "value")
    refused = F.lit(False)
    for c in REQUIRED:
        refused = refused | F.col(c).isNull()
    return scored.withColumn("refused", refused)


def publish_sentiment(spark: SparkSession, data_dir: str, folder: str, **params) -> None:
    """Write entity-sentiment records to ``crypto-sentiment`` under ``folder``.

    What cannot be published goes to ``quarantine`` with its reason: the dead
    letters, and posts whose records lack a required field ('refused').
    """
    # Scored once, as both outputs are cut from it.
    sentiment_records(spark, data_dir, **params).write.parquet(f"{folder}/scored")
    records = spark.read.parquet(f"{folder}/scored")
    records.where(~F.col("refused")).select(*SENTIMENT_COLUMNS).write.parquet(f"{folder}/crypto-sentiment")
    refused = records.where("refused").select("partition", "offset", F.lit("refused").alias("reason"), F.col("value").alias("raw"))
    refused = refused.dropDuplicates(["partition", "offset"])
    post_dead_letters(spark, data_dir).unionByName(refused).write.parquet(f"{folder}/quarantine")


def post_sentiment(spark: SparkSession, data_dir: str, folder: str | None = None, **params) -> DataFrame:
    """Publish the sentiment of original posts and return the published records."""
    folder = folder or job_folder(spark, "post-sentiment")
    publish_sentiment(spark, data_dir, folder, **params)
    return spark.read.parquet(f"{folder}/crypto-sentiment")


def translate_posts(
    spark: SparkSession, data_dir: str, translate: Callable[[Column, Column], Column] = identity_translation
) -> DataFrame:
    """Original non-English posts re-keyed by user name, with their translated text.

    ``translate`` maps (text, lang) columns to the English text; pass a
    Column expression, or a pandas UDF wrapping a translation client for a
    real service.  The default leaves the text as it is.
    """
    originals = valid_posts(spark, data_dir).where(~F.col("retweet") & (F.col("lang") != "en"))
    return originals.select(
        "partition",
        "offset",
        F.encode(F.col("username"), "UTF-8").alias("key"),
        "id",
        "lang",
        F.col("text").alias("original_text"),
        translate(F.col("text"), F.col("lang")).alias("text"),
    )


def entity_sentiment_service(
    spark: SparkSession,
    data_dir: str,
    analyze: Callable[[DataFrame], DataFrame] | None = None,
    entities: Iterable[str] = DEFAULT_ENTITIES,
) -> DataFrame:
    """Entities detected in every usable post, each with sentiment, magnitude and salience.

    ``analyze`` stands for a language-analysis service: it takes the posts
    (partition, offset, id, lang, text) and returns one row per post and
    entity with those scores, for instance through ``mapInPandas`` calling a
    client in batches.  The default analyzer takes as entities the listed words in
    any case, tags and user names (``#up``, ``$coin``, ``@user``), and runs of
    capitalised words; they are reported in lower case and scored with the
    sentiment lexicon.
    """
    posts = valid_posts(spark, data_dir).where(F.col("text").isNotNull()).select(
        "partition", "offset", "id", "lang", "text"
    )
    if analyze is not None:
        return analyze(posts)
    listed = "|".join(re.escape(e) for e in entities)
    pattern = rf"(?i:\b(?:{listed})\b)|[#$@]\w+|\b[A-Z]\w+(?: [A-Z]\w+)*"
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    named = F.transform(found, lambda name: F.ltrim(F.lower(name), F.lit("#$@")))
    return score_entities(posts, named).select(
        "partition", "offset", "id", "entity", "text", "sentiment_score", "sentiment_magnitude", "salience"
    )


def post_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts serialized back as lowerCamelCase UTF-8 JSON (null fields omitted)."""
    p = typed_posts(log(spark, data_dir, "post_log"))
    body = F.struct(
        F.col("created_at").alias("createdAt"),
        F.col("id").alias("id"),
        F.col("lang").alias("lang"),
        F.col("retweet").alias("retweet"),
        F.col("text").alias("text"),
        F.col("username").alias("username"),
    )
    return p.select("partition", "offset", "key", F.encode(F.to_json(body), "UTF-8").alias("value"))


def post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per '@user' mention, re-keyed by the mentioned user."""
    p = typed_posts(log(spark, data_dir, "post_log")).where(F.col("text").isNotNull())
    return p.select(
        "partition", "offset", "id", "username", F.posexplode(mentions("text")).alias("position", "mentioned")
    ).select("partition", "offset", F.col("position").cast("int").alias("position"), "mentioned", "id", "username")


def creation_time() -> Column:
    """``created_at`` as a timestamp; null beyond the years that a timestamp holds."""
    return F.timestamp_micros(F.try_multiply(F.col("created_at"), F.lit(1000)))


def post_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable post's clock: creation time when present, else log time, and the lag.

    A creation time that no timestamp can hold gives a null time and lag.
    """
    p = typed_posts(log(spark, data_dir, "post_log"))
    has = F.col("created_at").isNotNull()
    event_time = F.when(has, creation_time()).otherwise(F.col("timestamp"))
    return p.select(
        "partition",
        "offset",
        "id",
        event_time.alias("event_time"),
        F.when(has, F.lit("event")).otherwise(F.lit("log")).alias("time_source"),
        (F.try_subtract(F.unix_micros("timestamp"), F.unix_micros(event_time)) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def post_entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly post count and mean sentiment per allow-listed entity (by creation time)."""
    s = sentiment_records(spark, data_dir).where(~F.col("refused"))
    hour_ms = MICROS["h"] // 1000
    hour = F.floor(F.col("created_at") / F.lit(hour_ms))
    start = F.timestamp_micros(F.try_multiply(hour, F.lit(hour_ms * 1000)))  # null beyond the years of a timestamp
    return s.groupBy(start.alias("window_start"), "entity").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment_score").alias("avg_score")
    )


def route_round_robin(
    spark: SparkSession, data_dir: str, n: int = 6, bucket_us: int = MICROS["m"]
) -> DataFrame:
    """Keyless posts numbered in arrival order and spread over n partitions in turn.

    The global numbering is a running count over minute buckets of arrival
    time: bucket sizes are summed once and carried forward, and each bucket
    is numbered in its own task, so no single task orders the whole log.
    """
    p = log(spark, data_dir, "post_log", where=F.col("key").isNull())
    numbered = running(
        p,
        by=[],
        order=[F.col(c) for c in ARRIVAL],
        bucket=bucket("timestamp", bucket_us),
        value=F.lit(1).cast("long"),
        how="sum",
        out="_n",
    )
    return numbered.select("partition", "offset", F.pmod(F.col("_n") - 1, F.lit(n)).cast("int").alias("target"))


def retain_log_by_size(
    spark: SparkSession, data_dir: str, limit: int = 262144, offsets_per_bucket: int = 1 << 16
) -> DataFrame:
    """Newest records of each partition whose value bytes, summed from the newest
    down, stay within ``limit``; older records expire."""
    p = log(spark, data_dir, "post_log")
    r = running(
        p,
        by=["topic", "partition"],
        order=[F.col("offset")],
        bucket=F.floor(F.col("offset") / F.lit(offsets_per_bucket)).cast("long"),
        value=F.coalesce(F.octet_length("value"), F.lit(0)).cast("long"),
        how="sum",
        out="_bytes",
        descending=True,
    )
    return r.where(F.col("_bytes") <= F.lit(limit)).select("topic", "partition", "offset", "timestamp", "key", "value")


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.  A
# value is a post when it decodes as UTF-8 and parses as a JSON object.
_POSTS = """
WITH p AS (SELECT DISTINCT * FROM post_log),
d AS (SELECT *, CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS txt FROM p),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CAST(txt AS JSON) END AS v FROM d),
o AS (
  SELECT *, json_type(v) = 'OBJECT' AS obj,
    CASE WHEN json_type(v, '$.CreatedAt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.CreatedAt') AS BIGINT)
         WHEN json_type(v, '$.CreatedAt') = 'VARCHAR' AND regexp_matches(json_extract_string(v, '$.CreatedAt'), '^-?[0-9]+$')
         THEN TRY_CAST(json_extract_string(v, '$.CreatedAt') AS BIGINT) END AS created_at,
    CASE WHEN json_type(v, '$.Id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.Id') AS BIGINT)
         WHEN json_type(v, '$.Id') = 'VARCHAR' AND regexp_matches(json_extract_string(v, '$.Id'), '^-?[0-9]+$')
         THEN TRY_CAST(json_extract_string(v, '$.Id') AS BIGINT) END AS id,
    CASE WHEN json_type(v, '$.Lang') = 'VARCHAR' THEN json_extract_string(v, '$.Lang') END AS lang,
    CASE WHEN json_type(v, '$.Retweet') = 'BOOLEAN' THEN CAST(json_extract(v, '$.Retweet') AS BOOLEAN) END AS retweet,
    CASE WHEN json_type(v, '$.Text') = 'VARCHAR' THEN json_extract_string(v, '$.Text') END AS text,
    CASE WHEN json_type(v, '$.Username') = 'VARCHAR' THEN json_extract_string(v, '$.Username') END AS username
  FROM j
)
"""

POST_INGEST_SQL = _POSTS + """
SELECT partition, "offset", created_at, id, lang, retweet, text, username FROM o WHERE obj
"""

POST_DEAD_LETTERS_SQL = _POSTS + """
SELECT partition, "offset",
       CASE WHEN value IS NULL THEN 'null' WHEN obj IS NOT TRUE THEN 'unparseable' ELSE 'incomplete' END AS reason,
       value AS raw
FROM o WHERE value IS NULL OR obj IS NOT TRUE OR lang IS NULL OR retweet IS NULL
"""

POST_MENTIONS_SQL = _POSTS + """,
m AS (SELECT partition, "offset", id, username, regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1) AS ms
      FROM o WHERE obj AND text IS NOT NULL)
SELECT partition, "offset", CAST(generate_subscripts(ms, 1) - 1 AS INTEGER) AS position, unnest(ms) AS mentioned,
       id, username
FROM m
"""

POST_EVENT_TIME_SQL = _POSTS + """
SELECT partition, "offset", id,
       CASE WHEN created_at IS NOT NULL THEN make_timestamp(created_at * 1000) ELSE timestamp END AS event_time,
       CASE WHEN created_at IS NOT NULL THEN 'event' ELSE 'log' END AS time_source,
       (epoch_us(timestamp) - CASE WHEN created_at IS NOT NULL THEN created_at * 1000 ELSE epoch_us(timestamp) END)
         / 1000000.0 AS lag_seconds
FROM o WHERE obj
"""

POST_SENTIMENT_SQL = _POSTS + """,
k AS (
  SELECT partition, "offset", CASE WHEN lang = 'en' THEN key ELSE encode(username) END AS key, created_at, id, text,
         regexp_extract_all(text, '[A-Za-z0-9_]+') AS words
  FROM o WHERE obj AND lang IS NOT NULL AND retweet IS NOT NULL AND NOT retweet
),
s AS (
  SELECT *, list_filter(words, lambda w: w IN ('crypt', 'ethereum')) AS hits,
         len(list_filter(words, lambda w: lower(w) IN ('gain', 'bull', 'moon', 'good', 'great', 'strong', 'win', 'up'))) AS p,
         len(list_filter(words, lambda w: lower(w) IN ('loss', 'bear', 'dump', 'bad', 'weak', 'scam', 'crash', 'down'))) AS n
  FROM k
),
e AS (SELECT *, unnest(list_distinct(hits)) AS entity FROM s WHERE len(hits) > 0)
SELECT partition, "offset", key, created_at, id, entity, text,
       CASE WHEN p + n = 0 THEN 0.0 ELSE (p - n) / (p + n) END AS sentiment_score,
       CAST(p + n AS DOUBLE) AS sentiment_magnitude,
       len(list_filter(hits, lambda h: h = entity)) / len(hits) AS salience
FROM e WHERE created_at IS NOT NULL AND id IS NOT NULL AND text IS NOT NULL
"""

POST_ENTITY_TRENDS_SQL = f"""
SELECT make_timestamp(CAST(floor(created_at / 3600000) AS BIGINT) * 3600000000) AS window_start, entity,
       count(*) AS posts, avg(sentiment_score) AS avg_score
FROM ({POST_SENTIMENT_SQL}) r GROUP BY ALL
"""

ROUTE_ROUND_ROBIN_SQL = """
WITH p AS (SELECT DISTINCT * FROM post_log WHERE key IS NULL)
SELECT partition, "offset",
       CAST((row_number() OVER (ORDER BY timestamp, partition, "offset") - 1) % 6 AS INTEGER) AS target
FROM p
"""

RETAIN_LOG_BY_SIZE_SQL = """
WITH p AS (SELECT DISTINCT * FROM post_log),
r AS (SELECT *, sum(coalesce(octet_length(value), 0)) OVER (PARTITION BY topic, partition ORDER BY "offset" DESC
                                                             ROWS UNBOUNDED PRECEDING) AS used
      FROM p)
SELECT topic, partition, "offset", timestamp, key, value FROM r WHERE used <= 262144
"""

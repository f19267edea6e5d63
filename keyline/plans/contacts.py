"""Jobs over the customer log: three topics of customer records.

* ``customer-country``: value is a UTF-8 country name, null is a tombstone.
* ``customer-contacts``: JSON contacts; ``schema_id`` names the writer version
  (1: name, ssn; 2: name, ssn, segment).
* ``customer-binary``: big-endian int32 id, int32 length, UTF-8 name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import json as J
from keyline.functions.binary import int32_be
from keyline.functions.murmur import murmur2
from keyline.functions.text import is_utf8, utf8
from keyline.functions.time import MICROS, bucket
from keyline.operators import routing
from keyline.operators.scans import previous, running
from keyline.operators.tables import join_tables, snapshot
from keyline.plans.common import ARRIVAL, log, raw_log
from keyline.session import job_folder
from keyline.sources.logs import read_table

COUNTRY = "customer-country"
CONTACTS = "customer-contacts"
BINARY = "customer-binary"
HOT_CUSTOMER = "Banana"
CONTACT_VERSIONS = {1: ["name", "ssn"], 2: ["name", "ssn", "segment"]}


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return log(spark, data_dir, "contact_log", where=F.col("topic") == F.lit(name))


def topics_scan(
    spark: SparkSession, data_dir: str, topics: list[str] | None = None, pattern: str = "customer-(country|contacts)"
) -> DataFrame:
    """Several topics at once, by exact list or by a pattern matching the whole name."""
    c = log(spark, data_dir, "contact_log")
    cond = F.col("topic").isin(topics) if topics is not None else F.col("topic").rlike(f"^(?:{pattern})\\z")
    return c.where(cond).select(
        "topic", "partition", "offset", "timestamp", "schema_id", utf8("key").alias("key"), utf8("value").alias("value")
    )


def print_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Country records rendered as the console consumer prints them, and written as text to ``console`` under ``folder``."""
    folder = folder or job_folder(spark, "print-records")
    rendered_records(spark, data_dir).write.parquet(f"{folder}/records")
    lines = spark.read.parquet(f"{folder}/records")
    lines.select("line").write.text(f"{folder}/console")
    return lines


def rendered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    c = topic(spark, data_dir, COUNTRY)
    null = F.lit("null")
    line = F.format_string(
        "topic = %s, partition = %d, offset = %d, customer = %s, country = %s",
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.coalesce(utf8("key"), null),
        F.coalesce(utf8("value"), null),
    )
    return c.select("partition", "offset", line.alias("line"))


def route_by_key(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Partition of every distinct key under the default key hash."""
    keys = read_table(spark, data_dir, "contact_log").where(F.col("key").isNotNull()).select("key").distinct()
    return keys.select(
        utf8("key").alias("key"), murmur2(F.col("key")).alias("hash"), routing.by_key(F.col("key"), n).alias("partition")
    )


def route_hot_key(spark: SparkSession, data_dir: str, n: int = 4, hot: str = HOT_CUSTOMER) -> DataFrame:
    """Country records routed with a dedicated last partition for the hot customer."""
    c = topic(spark, data_dir, COUNTRY)
    target = routing.hot_key(F.col("key"), n, hot.encode("utf-8"))
    return c.select(
        "partition",
        "offset",
        utf8("key").alias("customer"),
        target.alias("target"),
        F.when(F.col("key").isNull(), F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
    )


def publish_records(
    spark: SparkSession,
    data_dir: str,
    n: int = 3,
    to_topic: str = "customer-country-copy",
    bucket_us: int = MICROS["h"],
    folder: str | None = None,
) -> DataFrame:
    """Append keyed country records to a new topic of n partitions, in folders by topic and partition; returns the receipts.

    Each record goes to its key's partition; offsets count from 0 per target
    partition in input order, computed as a bucketed running count so a hot
    key's partition is numbered by many tasks.  Null keys are refused.
    """
    c = topic(spark, data_dir, COUNTRY).where(F.col("key").isNotNull())
    routed = c.withColumn("_target", routing.by_key(F.col("key"), n))
    numbered = running(
        routed,
        by=["_target"],
        order=[F.col(x) for x in ARRIVAL],
        bucket=bucket("timestamp", bucket_us),
        value=F.lit(1).cast("long"),
        how="sum",
        out="_n",
    )
    receipts = numbered.select(
        F.lit(to_topic).alias("topic"),
        F.col("_target").cast("int").alias("partition"),
        (F.col("_n") - 1).alias("offset"),
        "key",
        "value",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    # Each record carries its place in the source, which makes the written topic its own list of receipts.
    folder = folder or job_folder(spark, "published")
    receipts.hint("rebalance", "partition").write.partitionBy("topic", "partition").parquet(folder)
    return spark.read.schema(receipts.schema).parquet(folder).select(receipts.columns)


def contact_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country records per country (every record, tombstones skipped, exact names)."""
    c = topic(spark, data_dir, COUNTRY).where(F.col("value").isNotNull())
    return c.groupBy(utf8("value").alias("country")).agg(F.count(F.lit(1)).alias("records"))


def country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer → country table (key bytes, country)."""
    # The latest row per key is a choice by order, which copies cannot change.
    c = raw_log(spark, data_dir, "contact_log", where=(F.col("topic") == COUNTRY) & F.col("key").isNotNull())
    snap = snapshot(c, "key", "value", ARRIVAL)
    return snap.select(F.col("_key").alias("key"), utf8("value").alias("country"))


def contact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer → contact table (key bytes, name, ssn, segment)."""
    c = raw_log(spark, data_dir, "contact_log", where=(F.col("topic") == CONTACTS) & F.col("key").isNotNull())
    snap = snapshot(c, "key", "value", ARRIVAL)
    fields = [contact_field(f).alias(f) for f in ["name", "ssn", "segment"]]
    return J.with_parsed(snap, contact_text()).select(F.col("_key").alias("key"), *fields)


def country_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per country; moves and deletes retract the old country."""
    return country_table(spark, data_dir).groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def country_count_history(spark: SparkSession, data_dir: str, bucket_us: int = MICROS["h"]) -> DataFrame:
    """Customers per country after every change of the customer-country changelog.

    Each record retracts its customer's previous country (-1) and adds the new
    one (+1; a tombstone adds nothing), the table-aggregate rule with an adder
    and a subtractor; a running sum per country in arrival order gives the
    count after each change.  Rows whose changes cancel out (a customer
    re-written with the same country) are left out.  The last count of each
    country equals ``country_live_counts``.
    """
    c = topic(spark, data_dir, COUNTRY).where(F.col("key").isNotNull()).withColumn("_country", utf8("value"))
    order = [F.col(x) for x in ARRIVAL]
    withprev = previous(c, ["key"], order, bucket("timestamp", MICROS["d"]), F.col("_country"), "_before")
    moves = withprev.select(
        "partition", "offset", "timestamp",
        F.explode(
            F.array(
                F.struct(F.col("_before.v").alias("country"), F.lit(-1).alias("d")),
                F.struct(F.col("_country").alias("country"), F.lit(1).alias("d")),
            )
        ).alias("m"),
    ).where(F.col("m.country").isNotNull())
    deltas = moves.groupBy("partition", "offset", "timestamp", F.col("m.country").alias("country")).agg(
        F.sum("m.d").cast("long").alias("delta")
    ).where(F.col("delta") != 0)
    history = running(deltas, ["country"], order, bucket("timestamp", bucket_us), F.col("delta"), "sum", "customers")
    return history.select("partition", "offset", "timestamp", "country", "delta", F.col("customers").cast("long").alias("customers"))


def contact_tables_joined(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """The current country and contact tables joined on customer key."""
    j = join_tables(country_table(spark, data_dir), contact_table(spark, data_dir), "key", how)
    return j.select(utf8("key").alias("customer"), "country", "name", "ssn", "segment")


def contact_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_tables_joined(spark, data_dir, "inner")


def contact_table_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_tables_joined(spark, data_dir, "left")


def contact_table_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_tables_joined(spark, data_dir, "full")


def contact_text() -> Column:
    """The text of a JSON contact; null if the value is no UTF-8."""
    return F.when(is_utf8("value"), F.col("value").cast("string"))


def contact_field(name: str) -> Column:
    """A text field of a parsed contact; null if the contact is no object or the field no string."""
    return F.when(F.col("_obj"), J.string_field(F.col("_v"), name))


def checked_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts checked against the customer schema (name and ssn required strings)."""
    c = J.with_parsed(topic(spark, data_dir, CONTACTS), contact_text())
    name, ssn = contact_field("name"), contact_field("ssn")
    ok = name.isNotNull() & ssn.isNotNull()
    reason = F.when(ok, F.lit(None).cast("string")).when(~F.col("_obj"), F.lit("unparseable")).otherwise(F.lit("schema"))
    return c.select(
        "partition",
        "offset",
        utf8("key").alias("customer"),
        F.when(ok, name).alias("name"),
        F.when(ok, ssn).alias("ssn"),
        F.when(ok, F.lit("written")).otherwise(F.lit("refused")).alias("status"),
        reason.alias("reason"),
    )


def contact_checked_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write passing contacts to ``customers`` under the customer schema; returns the report on all, refused ones too."""
    folder = folder or job_folder(spark, "checked-contacts")
    checked_contacts(spark, data_dir).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    report.where("status = 'written'").select("name", "ssn").write.parquet(f"{folder}/customers")
    return report


def contact_versions_read(spark: SparkSession, data_dir: str, versions: dict[int, list[str]] | None = None) -> DataFrame:
    """Contacts of all writer versions projected onto the reader schema (name, ssn, segment).

    A field the writer version lacks reads as null even when the bytes hold
    it; records with a missing or unknown version are rejected.
    """
    versions = versions or CONTACT_VERSIONS
    reader = ["name", "ssn", "segment"]
    known = F.col("schema_id").isin(list(versions))
    c = J.with_parsed(topic(spark, data_dir, CONTACTS).where(known), contact_text())
    cols = []
    for f in reader:
        having = [sid for sid, fields in versions.items() if f in fields]
        cols.append(F.when(F.col("schema_id").isin(having), contact_field(f)).alias(f))
    return c.where("_obj").select("partition", "offset", "schema_id", *cols)


def _binary_layout() -> tuple[Column, Column]:
    """Whether a binary customer is well-formed, and the length of its name in bytes (-1: none)."""
    b = F.col("value")
    size = F.octet_length(b)
    header = b.isNotNull() & (size >= 8)
    length = F.when(header, int32_be(b, 5))
    return header & (length >= -1) & ((length == -1) | (size - 8 >= length)), length


def binary_name() -> Column:
    """The name in a binary customer; null if it has none or is malformed."""
    ok, length = _binary_layout()
    return F.when(ok & (length >= 0), utf8(F.substring("value", 9, F.greatest(length, F.lit(0)))))


def binary_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-prefixed binary customers decoded, with a status per record."""
    ok, _ = _binary_layout()
    return topic(spark, data_dir, BINARY).select(
        "partition",
        "offset",
        F.when(ok, int32_be(F.col("value"), 1)).alias("id"),
        binary_name().alias("name"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "value",
    )


def contact_binary_read(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed rows of the binary customers; rejected records go to ``dead-letters`` under ``folder`` with their bytes."""
    folder = folder or job_folder(spark, "binary-contacts")
    binary_contacts(spark, data_dir).write.parquet(f"{folder}/read")
    rows = spark.read.parquet(f"{folder}/read")
    rows.where("status = 'rejected'").select("partition", "offset", "value").write.parquet(f"{folder}/dead-letters")
    return rows.drop("value")


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.
_CONTACT_JSON = """
CASE WHEN json_type(v, '$.{f}') = 'VARCHAR' THEN json_extract_string(v, '$.{f}') END
"""


def _field(f: str) -> str:
    return _CONTACT_JSON.format(f=f).strip()


CONTACT_COUNTRY_COUNTS_SQL = """
SELECT decode(value) AS country, count(*) AS records
FROM (SELECT DISTINCT * FROM contact_log WHERE topic = 'customer-country' AND value IS NOT NULL) c
GROUP BY 1
"""

_TABLES = f"""
WITH c AS (SELECT DISTINCT * FROM contact_log WHERE key IS NOT NULL),
country AS (
  SELECT key, decode(arg_max_null(value, (timestamp, partition, "offset"))) AS country
  FROM c WHERE topic = 'customer-country' GROUP BY key
),
contact_raw AS (
  SELECT key, arg_max_null(value, (timestamp, partition, "offset")) AS value
  FROM c WHERE topic = 'customer-contacts' GROUP BY key
),
contact AS (
  SELECT key, {_field('name')} AS name, {_field('ssn')} AS ssn, {_field('segment')} AS segment
  FROM (SELECT key, CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(decode(value))
                         AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
                    THEN CAST(decode(value) AS JSON) END AS v
        FROM contact_raw WHERE value IS NOT NULL)
),
live AS (SELECT * FROM country WHERE country IS NOT NULL)
"""

COUNTRY_LIVE_COUNTS_SQL = _TABLES + "SELECT country, count(*) AS customers FROM live GROUP BY 1"

_TABLE_JOIN = _TABLES + """
SELECT decode(coalesce(l.key, k.key)) AS customer, l.country, k.name, k.ssn, k.segment
FROM live l {how} JOIN contact k ON l.key = k.key
"""
CONTACT_TABLE_INNER_JOIN_SQL = _TABLE_JOIN.format(how="")
CONTACT_TABLE_LEFT_JOIN_SQL = _TABLE_JOIN.format(how="LEFT")
CONTACT_TABLE_OUTER_JOIN_SQL = _TABLE_JOIN.format(how="FULL OUTER")

CONTACT_CHECKED_EXPORT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM contact_log WHERE topic = 'customer-contacts'),
j AS (SELECT *, CASE WHEN value IS NOT NULL AND TRY(decode(value)) IS NOT NULL AND json_valid(decode(value))
                      AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS v
      FROM c),
f AS (SELECT *, {_field('name')} AS name, {_field('ssn')} AS ssn FROM j)
SELECT partition, "offset", TRY(decode(key)) AS customer,
       CASE WHEN name IS NOT NULL AND ssn IS NOT NULL THEN name END AS name,
       CASE WHEN name IS NOT NULL AND ssn IS NOT NULL THEN ssn END AS ssn,
       CASE WHEN name IS NOT NULL AND ssn IS NOT NULL THEN 'written' ELSE 'refused' END AS status,
       CASE WHEN name IS NOT NULL AND ssn IS NOT NULL THEN NULL WHEN v IS NULL THEN 'unparseable' ELSE 'schema' END
         AS reason
FROM f
"""

CONTACT_VERSIONS_READ_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM contact_log WHERE topic = 'customer-contacts' AND schema_id IN (1, 2)),
j AS (SELECT *, CASE WHEN value IS NOT NULL AND TRY(decode(value)) IS NOT NULL AND json_valid(decode(value))
                      AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS v
      FROM c)
SELECT partition, "offset", schema_id, {_field('name')} AS name, {_field('ssn')} AS ssn,
       CASE WHEN schema_id = 2 THEN {_field('segment')} END AS segment
FROM j WHERE v IS NOT NULL
"""

COUNTRY_COUNT_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM contact_log WHERE topic = 'customer-country' AND key IS NOT NULL),
p AS (SELECT *, decode(value) AS country,
             lag(decode(value)) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset") AS before FROM c),
m AS (
  SELECT partition, "offset", timestamp, before AS country, -1 AS d FROM p WHERE before IS NOT NULL
  UNION ALL
  SELECT partition, "offset", timestamp, country, 1 AS d FROM p WHERE country IS NOT NULL
),
g AS (SELECT partition, "offset", timestamp, country, sum(d) AS delta FROM m GROUP BY ALL HAVING sum(d) <> 0)
SELECT partition, "offset", timestamp, country, CAST(delta AS BIGINT) AS delta,
       CAST(sum(delta) OVER (PARTITION BY country ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING)
            AS BIGINT) AS customers
FROM g
"""

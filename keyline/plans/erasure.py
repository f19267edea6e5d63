"""Erase what the customer log holds about customers who were deleted.

A null country deletes a customer.  Everything recorded about them up to their last deletion goes, on all
topics; the deletion itself stays, so that later readers learn of it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import json as J
from keyline.functions.text import utf8
from keyline.plans.common import raw_log
from keyline.plans.contacts import BINARY, CONTACTS, COUNTRY, binary_name, contact_field, contact_text
from keyline.session import job_folder
from keyline.sources.logs import LOG_POSITION

_COUNTS = {COUNTRY: "country_records", CONTACTS: "contact_records", BINARY: "binary_records"}


def with_customer(log: DataFrame) -> DataFrame:
    """Adds ``customer``, whom a record is about: the one its key names or, without a key, its value; null for nobody."""
    unnamed = F.col("key").isNull()
    parsed = J.with_parsed(log, F.when(unnamed & (F.col("topic") == CONTACTS), contact_text()))
    named = F.coalesce(contact_field("name"), F.when(F.col("topic") == BINARY, binary_name()))
    return parsed.withColumn("customer", F.when(unnamed, named).otherwise(utf8("key"))).drop("_v", "_obj")


def erase_deleted_customers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the customer log without the erased records to ``folder``, and return what was erased of each deleted customer.

    ``folder`` is a data folder like ``data_dir`` then: put its ``contact_log.parquet`` in the place of the old log,
    whose files this job leaves alone.  Kept records keep offsets and bytes, and are repeated where they were.
    Beside it, ``erased`` lists the positions that went, without what they held.
    """
    folder = folder or job_folder(spark, "erased-customers")
    log = raw_log(spark, data_dir, "contact_log")
    deletions = log.where((F.col("topic") == COUNTRY) & F.col("key").isNotNull() & F.col("value").isNull())
    last = F.max(F.struct("timestamp", "partition", "offset")).alias("last")
    deletions.groupBy(utf8("key").alias("customer")).agg(last).write.parquet(f"{folder}/deletions")
    deletions = spark.read.parquet(f"{folder}/deletions")

    # One row per deleted customer meets the log, so that a busy customer's records can be split over tasks.
    about = with_customer(log.where(F.col("topic").isin(list(_COUNTS)))).select(*LOG_POSITION, "timestamp", "customer")
    itself = (F.col("topic") == COUNTRY) & (F.col("partition") == F.col("last.partition")) & (F.col("offset") == F.col("last.offset"))
    gone = about.where(F.col("customer").isNotNull()).join(deletions, "customer").where((F.col("timestamp") <= F.col("last.timestamp")) & ~itself)
    gone.select("customer", *LOG_POSITION).write.parquet(f"{folder}/erased")
    erased = spark.read.parquet(f"{folder}/erased")
    log.join(erased, LOG_POSITION, "left_anti").write.parquet(f"{folder}/contact_log.parquet")

    sums = [F.count_if(F.col("topic") == topic).alias(name) for topic, name in _COUNTS.items()]
    counts = erased.distinct().groupBy("customer").agg(*sums)
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS.values()]
    return deletions.join(counts, "customer", "left").select("customer", F.col("last.timestamp").alias("deleted_at"), *numbers)

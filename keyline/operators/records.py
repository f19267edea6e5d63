"""Record-level operators that need more than one DataFrame call.

Filtering, mapping, re-keying, flat-mapping and merging records are single
Spark calls (``where``, ``select``, ``withColumn``, ``posexplode`` /
``inline``, ``unionByName``) and are used as such throughout the jobs.  What
needs its own rule is branching: a record goes to the first branch whose
predicate holds, and a record no predicate accepts is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def branch(df: DataFrame, predicates: list[Column]) -> list[DataFrame]:
    """Split ``df`` by predicates, first match wins; unmatched records are dropped.

    The label is one ``when`` chain evaluated once per record, and each
    branch is a filter on it, so the branches read the same scan.
    """
    label = F.lit(None).cast("int")
    for i, p in reversed(list(enumerate(predicates))):
        label = F.when(F.coalesce(p, F.lit(False)), F.lit(i)).otherwise(label)
    labelled = df.withColumn("_branch", label)
    return [labelled.where(F.col("_branch") == i).drop("_branch") for i in range(len(predicates))]


def generate_records(spark: SparkSession, n: int, value_prefix: str = "value ", key_prefix: str = "key-") -> DataFrame:
    """n records ``(key_prefix + i, value_prefix + i)`` as UTF-8 bytes, i from 0."""
    i = F.col("id").cast("string")
    return spark.range(n).select(
        F.encode(F.concat(F.lit(key_prefix), i), "UTF-8").alias("key"),
        F.encode(F.concat(F.lit(value_prefix), i), "UTF-8").alias("value"),
        F.col("id").alias("seq"),
    )

"""Ordered scans that stay parallel under hot keys.

A running value per key (a running count, a running maximum, the previous row)
is normally a window partitioned by the key, which sends every row of a key to
one task.  When one key holds a large share of the rows that task becomes the
whole job.  These operators split each key's rows into ordered slices, aggregate every
slice once, carry the aggregate of all earlier slices in with a small window over
the summaries, and finish the scan inside each slice.  The result is exact.

A slice is a bucket of one key (a time or offset range that rises with the scan
order).  A bucket with more than ``SLICE_ROWS`` rows is cut into parts by its row
count, so that a task stays small however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one slice should hold at most.
SLICE_ROWS = 2_000_000

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def crowded_buckets(rows: DataFrame, by: list[str], bucket: Column, position: Column, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Buckets of a key with more than ``slice_rows`` rows, and how to cut them along ``position``.

    There is at most one for every ``slice_rows`` rows of input, so a log of a
    trillion records gives tens of megabytes to broadcast.
    """
    sizes = rows.groupBy(*by, bucket.alias("_cut_b")).agg(
        F.count(F.lit(1)).alias("_cut_n"), F.min(position).alias("_cut_lo"), F.max(position).alias("_cut_hi")
    )
    parts = F.ceil(F.col("_cut_n") / F.lit(slice_rows)) / (F.col("_cut_hi") - F.col("_cut_lo") + 1)
    keys = [F.col(c).alias(f"_cut_k_{i}") for i, c in enumerate(by)]
    return F.broadcast(sizes.where(F.col("_cut_n") > slice_rows).select(*keys, "_cut_b", "_cut_lo", parts.alias("_cut_rate")))


def sliced(rows: DataFrame, by: list[str], bucket: Column, position: Column, crowded: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the row's bucket and its part of a crowded one; it never falls as ``position`` rises.

    Rows of one key at the same position share a part.
    """
    same = [F.col(c).eqNullSafe(F.col(f"_cut_k_{i}")) for i, c in enumerate(by)] + [bucket == F.col("_cut_b")]
    part = F.coalesce(F.floor((position - F.col("_cut_lo")) * F.col("_cut_rate")), F.lit(0))
    return rows.join(crowded, same, "left").withColumn(out, F.struct(bucket.alias("bucket"), part.alias("part"))).drop(*crowded.columns)


def _in_slices(rows: DataFrame, by: list[str], order: list[Column], bucket: Column, slice_rows: int, out: str) -> DataFrame:
    """Slices along the first column of ``order``, a time or a number."""
    is_time = isinstance(rows.select(order[0]).schema[0].dataType, T.TimestampType)
    position = F.unix_micros(order[0]) if is_time else order[0]
    return sliced(rows, by, bucket, position, crowded_buckets(rows, by, bucket, position, slice_rows), out)


def running(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    bucket: Column,
    value: Column,
    how: str,
    out: str,
    inclusive: bool = True,
    descending: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``out``: the running ``how`` ('sum', 'max' or 'min') of ``value`` per ``by`` in ``order``.

    ``bucket`` must not decrease along ``order`` (increase along it when
    ``descending`` scans from the end).  With ``inclusive`` the current row
    counts, otherwise only rows before it do (null for the first row under
    'max' and 'min', 0 under 'sum').
    """
    agg = _AGG[how]
    rows = _in_slices(df, by, order, bucket, slice_rows, "_scan_b").withColumn("_scan_v", value)
    border = F.col("_scan_b").desc() if descending else F.col("_scan_b").asc()
    summary = rows.groupBy(*by, "_scan_b").agg(agg("_scan_v").alias("_scan_s"))
    prior = Window.partitionBy(*by).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *[F.col(c).alias(f"_scan_k_{i}") for i, c in enumerate(by)],
        F.col("_scan_b").alias("_scan_cb"),
        agg("_scan_s").over(prior).alias("_scan_c"),
    )
    cond = [rows[c].eqNullSafe(carry[f"_scan_k_{i}"]) for i, c in enumerate(by)]
    cond.append(rows["_scan_b"] == carry["_scan_cb"])
    joined = rows.join(carry, cond, "inner").drop(*[f"_scan_k_{i}" for i in range(len(by))], "_scan_cb")
    ordered = [o.desc() for o in order] if descending else order
    frame = Window.partitionBy(*by, "_scan_b").orderBy(*ordered)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    within = agg("_scan_v").over(frame)
    if how == "sum":
        result = F.coalesce(F.col("_scan_c"), F.lit(0)) + F.coalesce(within, F.lit(0))
    elif how == "max":
        result = F.greatest(F.col("_scan_c"), within)
    else:
        result = F.least(F.col("_scan_c"), within)
    return joined.withColumn(out, result).drop("_scan_b", "_scan_v", "_scan_c", "_scan_s")


def previous(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    bucket: Column,
    value: Column,
    out: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``by`` in ``order``.

    ``value`` is wrapped in a struct so that "no previous row" (null ``out``)
    differs from "the previous row held null" (``out.v`` null).
    """
    rows = _in_slices(df, by, order, bucket, slice_rows, "_prev_b").withColumn("_prev_v", F.struct(value.alias("v"))).withColumn(
        "_prev_o", F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    )
    summary = rows.groupBy(*by, "_prev_b").agg(F.max_by("_prev_v", "_prev_o").alias("_prev_s"))
    prior = Window.partitionBy(*by).orderBy("_prev_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *[F.col(c).alias(f"_prev_k_{i}") for i, c in enumerate(by)],
        F.col("_prev_b").alias("_prev_cb"),
        F.last("_prev_s", ignorenulls=True).over(prior).alias("_prev_c"),
    )
    cond = [rows[c].eqNullSafe(carry[f"_prev_k_{i}"]) for i, c in enumerate(by)]
    cond.append(rows["_prev_b"] == carry["_prev_cb"])
    joined = rows.join(carry, cond, "inner").drop(*[f"_prev_k_{i}" for i in range(len(by))], "_prev_cb")
    frame = Window.partitionBy(*by, "_prev_b").orderBy("_prev_o")
    return joined.withColumn(out, F.coalesce(F.lag("_prev_v").over(frame), F.col("_prev_c"))).drop(
        "_prev_b", "_prev_v", "_prev_o", "_prev_c"
    )

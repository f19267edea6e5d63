"""Property tests: the bucketed operators equal a plain sequential computation
for any input and any bucket width."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from keyline.operators.scans import crowded_buckets, previous, running, sliced

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(1, 3))
times = st.integers(0, 60)
names = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@SLOW
@given(
    rows=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 50), st.one_of(st.none(), st.integers(-5, 5))), max_size=20),
    width=st.integers(1, 30),
    inclusive=st.booleans(),
    most=st.sampled_from([1, 3, 1000]),
)
def test_running_max_and_sum_equal_sequential_scan(spark, rows, width, inclusive, most):
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], "i long, k long, t long, v long")
    order = [F.col("t"), F.col("i")]
    b = F.floor(F.col("t") / width).cast("long")
    mx = {r.i: r.m for r in running(df, ["k"], order, b, F.col("v"), "max", "m", inclusive, slice_rows=most).collect()}
    sm = {r.i: r.s for r in running(df, ["k"], order, b, F.col("v"), "sum", "s", inclusive, slice_rows=most).collect()}
    pv = {r.i: r.p for r in previous(df, ["k"], order, b, F.col("v"), "p", most).collect()}
    for i, (k, t, v) in enumerate(rows):
        before = [(t2, j, v2) for j, (k2, t2, v2) in enumerate(rows) if k2 == k and (t2, j) < (t, i)]
        seen = [x[2] for x in before] + ([v] if inclusive else [])
        vals = [x for x in seen if x is not None]
        assert mx[i] == (max(vals) if vals else None)
        assert sm[i] == sum(vals)
        last = max(before)[2] if before else "none"
        assert (pv[i].v if pv[i] is not None else "none") == last


def test_slices_of_a_hot_key_stay_small(spark):
    # One key holds a third of the rows, all of them within an hour.
    rows = spark.range(90_000).select((F.col("id") % 3 * F.col("id")).alias("k"), (F.col("id") * 40_000).alias("t"))
    by, hour, at = ["k"], F.floor(F.col("t") / 3_600_000_000).cast("long"), F.col("t")
    cut = sliced(rows, by, hour, at, crowded_buckets(rows, by, hour, at, 1000), "slice")
    sizes = cut.groupBy("k", "slice").count()
    assert sizes.agg(F.sum("count"), F.max("count")).first()[:] == (90_000, 1000)

"""Removal of common lines, against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from conftest import ordered
from keyline.llm import common_lines, lookup

SPACE = " \t\n\v\f\r"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def expected(texts: list[str], least: int) -> list[tuple[str, int, int]]:
    held = Counter(k for text in texts for k in {key(line) for line in text.split("\n")})
    found = []
    for text in texts:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < least]
        found.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def test_common_lines_go(spark, texts):
    """Lines made up for the test: shared ones in other case and spacing, near misses, and one that nearly all texts hold."""
    held = [f"{text or ''}\n Menu É{' ' * (i % 3)}\nown {i}\n" + "Menu é\n\tABOUT us\r\n" * (i % 9 == 0) for i, text in enumerate(texts)]
    held += [None, "", "own 3", "Menu É"]
    rows = [(i, text, i, "y") for i, text in enumerate(held)] + [(None, held[5], 0, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, line string").repartition(7)
    for least in (3, 10):
        found = common_lines.drop_common_lines(docs, least)
        assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
        got = [(row.text, row.n_lines, row.n_dropped) for row in found.collect()]
        assert ordered(got) == ordered(expected([row[1] or "" for row in rows], least))
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0


def test_runs_merge_and_leave_out_known_common_lines(spark):
    runs = common_lines.LineRuns(spark, common=4, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(line,) for line in [1, 1, 1, 1, 2, 10 + batch, 10 + batch, 10 + batch]], "line long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert ordered(runs.common_lines().collect()) == [(1, 4), (2, 4)]


def test_look_up_of_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HOT_SHARE", 3)
    rows = spark.range(100).select("id", F.when(F.col("id") < 70, 0).otherwise(F.col("id") % 7).alias("key"))
    table = rows.groupBy("key").agg(F.count("*").alias("uses")).where("key < 5")
    inner, left = (lookup.look_up(rows, table, "key", "uses", how) for how in ("inner", "left"))
    assert ordered(inner.collect()) == ordered(rows.join(table, "key").collect())
    assert ordered(left.collect()) == ordered(rows.join(table, "key", "left").collect())

"""Offset ranges, the table store, and what is kept in it: any cut and order of the input gives the same result."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyline.operators import offsets
from keyline.plans import players
from keyline.sources.logs import read_table
from keyline.streaming import history
from keyline.streaming.store import Keyed, TableStore
from oracle import rows_of_duck, rows_of_spark, duck


def positions(spark, taken: list[tuple[int, int]]):
    return spark.createDataFrame([("t", p, o) for p, o in taken], "topic string, partition int, offset long")


def plain_ranges(taken: set[tuple[int, int]]) -> list[tuple[str, int, int, int]]:
    found: list[list[int]] = []
    for p, o in sorted(taken):
        if found and found[-1][0] == p and found[-1][2] + 1 == o:
            found[-1][2] = o
        else:
            found.append([p, o, o])
    return [("t", *row) for row in found]


def test_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(offsets, "PIECE", 8)  # so that ranges span pieces
    rng = random.Random(2)
    first = [(rng.randrange(3), rng.randrange(200)) for _ in range(300)]
    second = [(rng.randrange(4), rng.randrange(150, 260)) for _ in range(120)]
    ranges = offsets.offset_ranges(positions(spark, first))
    assert sorted(map(tuple, ranges.collect())) == plain_ranges(set(first))
    both = offsets.merge_ranges(ranges.unionByName(offsets.offset_ranges(positions(spark, second))))
    assert sorted(map(tuple, both.collect())) == plain_ranges({*first, *second})
    new = offsets.outside_ranges(positions(spark, second), ranges).collect()
    assert sorted(tuple(row)[1:] for row in new) == sorted(place for place in second if place not in set(first))


def test_store_changes_tables_together(spark, scratch):
    store = TableStore(spark, scratch, {"sums": Keyed("word string, n long", ["word"])}, {"log": "word string"}, buckets=4)

    def add(rows):
        return rows.groupBy("word").agg(F.sum("n").alias("n"))

    def counts(*words):
        return spark.createDataFrame([(word, 1) for word in words], "word string, n long")

    assert store.read("sums").count() == store.read("log").count() == 0
    store.commit(merge={"sums": (counts("a", "b", "a", None), add)}, add={"log": counts("a")})
    before = store._latest()["tables"]["sums"]
    store.commit(merge={"sums": (counts("a"), add)}, add={"log": counts("b", "c")})
    after = store._latest()["tables"]["sums"]
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1  # the other buckets stay
    assert {tuple(row) for row in store.read("sums").collect()} == {("a", 3), ("b", 1), (None, 1)}
    assert [tuple(row) for row in store.read("sums", ("a",)).collect()] == [("a", 3)]
    assert len(store.read("sums", ("a",)).inputFiles()) == 1

    def fail(rows):
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        store.commit(merge={"sums": (counts("b"), add), "positions": (offsets.offset_ranges(positions(spark, [(0, 1)])), fail)})
    assert [tuple(row) for row in TableStore(spark, scratch, store.keyed, store.outputs).read("sums", ("b",)).collect()] == [("b", 1)]
    assert sorted(row.word for row in store.read("log").collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("seed", [1, 2])
def test_history_in_portions_equals_one_run(spark, odd, scratch, seed):
    changes = read_table(spark, odd, "player_changes")
    store = history.history_store(spark, scratch)
    portions = list(range(4))
    random.Random(seed).shuffle(portions)
    for portion in [*portions, portions[0]]:  # in any order, one of them twice
        history.extend_history(store, changes.where(F.abs(F.hash("offset", F.lit(seed))) % 4 == portion))
    got = store.read("versions").where("name is not null").select("partition", "offset", "id", "name", "valid_from", "valid_to")
    assert rows_of_spark(got) == rows_of_duck(duck(odd), history.PLAYER_HISTORY_SQL)
    current = got.where("valid_to is null").select("id", "name", F.col("valid_from").alias("updated_at"))
    assert rows_of_spark(current) == rows_of_spark(players.player_snapshot(spark, odd))


def test_changes_turn_one_table_into_the_other(spark, odd):
    start, end = "2026-02-05 00:00", "2026-02-20 00:00"
    table = {row.id: row.name for row in players.player_snapshot(spark, odd, start).collect()}
    for row in players.table_changes_between(spark, odd, start, end).collect():
        assert table.get(row.id) == row.old_name and (row.old_name is None) == (row.op == "insert")
        table[row.id] = row.new_name
    assert {i: name for i, name in table.items() if name is not None} == {
        row.id: row.name for row in players.player_snapshot(spark, odd, end).collect()
    }
    assert players.table_changes_between(spark, odd, start, start).count() == 0

"""Hand-made cases for the semantics that small inputs pin down exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyline.plans import contacts, offsets, players, posts, scores, words
from tables import t, write


def _score(p, o, ts_s, player, product, score, event_id=None, log_s=None):
    ts = t(ts_s)
    return ("score-events", p, o, t(log_s) if log_s is not None else ts, event_id, player, product, score, ts)


def test_word_splitting_rules(spark, scratch):
    lines = ["a b.", " a", "", "...", "café x", "The A", None, "a b."]
    rows = [("wordcount-input", 0, i, t(i), None, v) for i, v in enumerate(lines)]
    rows.append(rows[0])  # the same log position landed twice
    write(spark, scratch, "text_lines", rows)
    got = {r.key: r.value for r in words.word_count(spark, scratch).collect()}
    assert got == {"a": "4", "": "2", "b": "2", "caf": "1", "x": "1"}
    updates = words.word_count_updates(spark, scratch).collect()
    best = {}
    for r in updates:
        best[r.word] = max(best.get(r.word, 0), r.running_count)
    assert {k: str(v) for k, v in best.items()} == got
    positions = sorted((r.offset, r.position, r.word) for r in updates if r.offset == 1)
    assert positions == [(1, 0, ""), (1, 1, "a")]


def _board_inputs(spark, scratch, arrivals):
    write(spark, scratch, "score_events", [_score(0, i, 100 + i, p, 7, s) for i, (p, s) in enumerate(arrivals)])
    write(spark, scratch, "player_changes", [("players", 0, i, t(0), i, f"p{i}") for i in range(1, 7)])
    write(spark, scratch, "games", [(7, "Seven")])


def test_changelog_as_of_join_and_tombstones(spark, scratch):
    write(
        spark, scratch, "player_changes",
        [("players", 0, 0, t(10), 1, "A"), ("players", 0, 1, t(20), 1, "B"), ("players", 0, 2, t(30), 1, None)],
    )
    write(spark, scratch, "score_events", [_score(0, i, s, 1, 7, 1.0) for i, s in enumerate([5, 10, 25, 35])]
          + [_score(0, 4, 40, None, 7, 1.0)])
    left = {r.offset: r.player_name for r in scores.scores_with_players_left(spark, scratch).collect()}
    assert left == {0: None, 1: "A", 2: "B", 3: None, 4: None}
    inner = sorted(r.offset for r in scores.scores_with_players(spark, scratch).collect())
    assert inner == [1, 2]
    assert players.player_snapshot(spark, scratch).count() == 0
    assert players.player_snapshot(spark, scratch, as_of="2026-02-02 00:00:25").collect()[0].name == "B"
    feed = [(r.op, r.old_name, r.new_name) for r in players.player_changes_feed(spark, scratch).orderBy("offset").collect()]
    assert feed == [("insert", None, "A"), ("update", "A", "B"), ("delete", "B", None)]


def test_default_key_routing_matches_recorded_split(spark):
    from keyline.functions.murmur import key_partition

    df = spark.createDataFrame([(f"key-{i}".encode(),) for i in range(100)], "k binary")
    parts = [r.p for r in df.select(key_partition("k", 3).alias("p")).collect()]
    assert [parts.count(i) for i in range(3)] == [26, 38, 36]
    assert parts[:12] == [1, 0, 2, 2, 0, 2, 2, 1, 1, 0, 2, 1]


def test_hot_key_routing(spark, scratch):
    keys = [b"Banana", None, b"Apple", b"key-3", b"Banana"]
    write(spark, scratch, "contact_log", [
        ("customer-country", 0, i, t(i), k, None, b"France") for i, k in enumerate(keys)
    ])
    rows = {r.offset: (r.target, r.status) for r in contacts.route_hot_key(spark, scratch).collect()}
    assert rows[0] == (3, "ok") and rows[4] == (3, "ok")
    assert rows[1] == (None, "rejected")
    assert all(0 <= rows[i][0] < 3 for i in (2, 3))


def test_binary_records(spark, scratch):
    import struct

    # Made-up records covering each malformed shape.
    values = [
        struct.pack(">ii", 7, 3) + b"Bob",
        struct.pack(">ii", 8, -1),
        struct.pack(">ii", 9, 5) + b"ab",
        b"\x00\x01",
        struct.pack(">ii", -2, 2) + b"\xff\xfe",
        struct.pack(">ii", 3, -2),
        None,
        struct.pack(">ii", 4, 1) + b"xyz",
    ]
    write(spark, scratch, "contact_log", [("customer-binary", 0, i, t(i), b"k", None, v) for i, v in enumerate(values)])
    got = {r.offset: (r.id, r.name, r.status) for r in contacts.contact_binary_read(spark, scratch).collect()}
    assert got == {
        0: (7, "Bob", "ok"),
        1: (8, None, "ok"),
        2: (None, None, "rejected"),
        3: (None, None, "rejected"),
        4: (-2, "��", "ok"),
        5: (None, None, "rejected"),
        6: (None, None, "rejected"),
        7: (4, "x", "ok"),
    }


def test_post_validation(spark, scratch):
    # Made-up post values, some deliberately broken.
    values = [
        b'{"Id":1,"Lang":"en","Retweet":false,"Text":"x","Username":"u1"}',
        b'{"Id":2,"Lang":"es","Retweet":false,"Text":"crypt up","Username":"u2","CreatedAt":5}',
        b'{"Id":3,"Lang":"en","Retweet":true,"Text":"x","Username":"u3"}',
        b'{"id":4,"lang":"en","retweet":false}',
        b"{bad",
        None,
        b"",
        b'{"Id":"12","CreatedAt":"7","Lang":"en","Retweet":false,"Text":"\xc3\xa9 @Ann and @bo_b@c"}',
        b"\xff\xfe",
    ]
    write(spark, scratch, "post_log", [("tweets", 0, i, t(i), b"k", v) for i, v in enumerate(values)])
    ingest = {r.offset: r for r in posts.post_ingest(spark, scratch).collect()}
    assert sorted(ingest) == [0, 1, 2, 3, 7]
    assert ingest[3].id is None and ingest[3].lang is None
    assert ingest[7].id == 12 and ingest[7].created_at == 7
    dead = {r.offset: r.reason for r in posts.post_dead_letters(spark, scratch).collect()}
    assert dead == {3: "incomplete", 4: "unparseable", 5: "null", 6: "unparseable", 8: "unparseable"}
    sent = posts.post_sentiment(spark, scratch).collect()
    assert [(r.offset, r.key, r.entity, r.sentiment_score) for r in sent] == [(1, b"u2", "crypt", 1.0)]
    m = [(r.offset, r.position, r.mentioned) for r in posts.post_mentions(spark, scratch).orderBy("position").collect()]
    assert m == [(7, 0, "Ann"), (7, 1, "bo_b"), (7, 2, "c")]


def test_post_export_round_trip(spark, sf001):
    import json

    typed = {(r.partition, r.offset): r for r in posts.post_ingest(spark, sf001).collect()}
    exported = posts.post_export(spark, sf001).collect()
    assert len(exported) == len(typed)
    names = {"createdAt": "created_at", "id": "id", "lang": "lang", "retweet": "retweet", "text": "text", "username": "username"}
    for r in exported:
        back = json.loads(bytes(r.value).decode("utf-8"))
        row = typed[(r.partition, r.offset)]
        assert {names[k]: v for k, v in back.items()} == {k: v for k, v in row.asDict().items() if v is not None and k in names.values()}


def test_session_gap_is_inclusive(spark, scratch):
    write(spark, scratch, "score_events", [_score(0, i, s, 1, 7, float(i)) for i, s in enumerate([0, 1800, 3601])])
    rows = sorted((r.session_start, r.session_end, r.records) for r in scores.score_sessions(spark, scratch).collect())
    assert [(a.replace(tzinfo=None), b.replace(tzinfo=None), n) for a, b, n in rows] == [
        (t(0).replace(tzinfo=None), t(3600).replace(tzinfo=None), 2),
        (t(3601).replace(tzinfo=None), t(5401).replace(tzinfo=None), 1),
    ]


def test_late_labels(spark, scratch):
    # One partition in offset order: 00:30, 01:05, 00:58 (high 01:05 is within the grace
    # that ends at 01:10), 01:11:40, then 00:20 (too late: high 01:11:40 is past 01:10).
    times = [1800, 3900, 3480, 4300, 1200]
    write(spark, scratch, "score_events", [_score(0, i, s, 1, 7, 1.0, log_s=5000 + i) for i, s in enumerate(times)])
    got = [r.label for r in scores.late_score_labels(spark, scratch).orderBy("offset").collect()]
    assert got == ["in_order", "in_order", "out_of_order", "in_order", "too_late"]


def test_replay_reset_policies(spark, scratch):
    rows = []
    for p, n in enumerate([3, 4, 5]):
        rows += [_score(p, o, 60 * o, 1, 7, 1.0) for o in range(n)]
    write(spark, scratch, "score_events", rows)
    assert offsets.replay_from_offset(spark, scratch, n=7).count() == 12
    assert offsets.replay_from_offset(spark, scratch, n=7, on_invalid="latest").count() == 0
    assert offsets.replay_from_offset(spark, scratch, n=2).count() == 1 + 2 + 3
    with pytest.raises(Exception):
        offsets.replay_from_offset(spark, scratch, n=7, on_invalid="error").collect()
    ranges = {r.partition: (r.min_offset, r.max_offset) for r in offsets.offset_range(spark, scratch).collect()}
    assert ranges == {0: (0, 2), 1: (0, 3), 2: (0, 4)}


def test_compaction_laws(spark, sf001, scratch):
    players.write_compacted_log(spark, sf001, scratch)
    once = spark.read.parquet(f"{scratch}/log")
    write(spark, scratch, "player_changes", [tuple(r) for r in once.withColumn("topic", F.lit("players")).select(
        "topic", "partition", "offset", "timestamp", "id", "name").collect()])
    again = players.compact_player_log(spark, scratch)
    assert sorted(again.collect()) == sorted(players.compact_player_log(spark, sf001).collect())
    snap_before = sorted(players.player_snapshot(spark, sf001).collect())
    assert sorted(players.player_snapshot(spark, scratch).collect()) == snap_before
    ends = {(r.partition, r.next_offset) for r in spark.read.parquet(f"{scratch}/next_offsets").collect()}
    assert ends == {(r.partition, r.next_offset) for r in players.next_offsets(
        spark.read.parquet(f"{sf001}/player_changes.parquet")).collect()}


def test_change_feed_replays_to_snapshot(spark, sf001):
    feed = players.player_changes_feed(spark, sf001).orderBy("timestamp", "partition", "offset").collect()
    table = {}
    for r in feed:
        if r.op == "delete":
            table.pop(r.id)
        else:
            table[r.id] = r.new_name
    snap = {r.id: r.name for r in players.player_snapshot(spark, sf001).collect()}
    assert table == snap


def test_dedupe_is_idempotent(spark, sf001, scratch):
    once = scores.dedupe_scores(spark, sf001)
    twice = scores.dedupe_by_id(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_branch_first_match_wins_and_drops_the_rest(spark):
    from keyline.operators.records import branch

    df = spark.createDataFrame([(1,), (5,), (12,), (None,)], "x int")
    small, medium = branch(df, [F.col("x") < 3, F.col("x") < 10])
    assert [r.x for r in small.collect()] == [1]
    assert [r.x for r in medium.collect()] == [5]


def test_generated_records_split_over_three_partitions(spark):
    from keyline.functions.murmur import key_partition
    from keyline.operators.records import generate_records

    recs = generate_records(spark, 100)
    counts = {r.p: r.n for r in recs.groupBy(key_partition("key", 3).alias("p")).agg(F.count("*").alias("n")).collect()}
    assert counts == {0: 26, 1: 38, 2: 36}


def test_moving_average_with_narrow_buckets(spark, sf001):
    from keyline.plans import prices

    wide = sorted(prices.price_moving_average(spark, sf001).collect())
    narrow = sorted(prices.price_moving_average(spark, sf001, bucket="7m").collect())
    assert len(wide) == len(narrow)
    for a, b in zip(wide, narrow):
        assert a.offset == b.offset and a.ticks == b.ticks and abs(a.avg_price - b.avg_price) < 1e-9


def test_country_history_ends_at_live_counts(spark, sf001):
    hist = contacts.country_count_history(spark, sf001).orderBy("timestamp", "partition", "offset").collect()
    last = {}
    for r in hist:
        last[r.country] = r.customers
    live = {r.country: r.customers for r in contacts.country_live_counts(spark, sf001).collect()}
    assert {k: v for k, v in last.items() if v} == live


def test_window_store_fetch_equals_direct(spark, sf001, scratch):
    import os

    path = os.path.join(scratch, "windows")
    scores.materialize_hourly_windows(spark, sf001, path)
    store = scores.read_window_store(spark, path)
    direct = scores.hourly_scores_fetch(spark, sf001)
    fetched = scores.hourly_scores_fetch(spark, sf001, store=store)
    assert sorted(fetched.collect()) == sorted(direct.collect())
    plan = fetched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "product_id" in plan.split("PartitionFilters")[1][:200]


def test_p99_is_exact_for_any_number_of_bins(spark, scratch):
    import random

    rnd = random.Random(3)
    big = [round(rnd.uniform(0, 1000), 3) for _ in range(3000)]
    low = [-v for v in big[:500]] + [0.0, -0.0, -1e-9]
    rows = [_score(0, i, 60 + i % 3000 * 1.0, 1, 7, v) for i, v in enumerate(big)]
    rows += [_score(1, i, 4000 + i, 1, 8, float(v)) for i, v in enumerate([5, 1, 9])]
    rows += [_score(2, i, 60 + i, 1, 9, v) for i, v in enumerate(low)]
    rows += [_score(3, i, 60 + i, 1, None, float("inf") if i else 2.0) for i in range(2)]
    write(spark, scratch, "score_events", rows)

    def exact(vals):
        vals = sorted(vals)
        return vals[-(-99 * len(vals) // 100) - 1]

    want = {7: (3000, exact(big)), 8: (3, 9.0), 9: (503, exact(low)), None: (2, float("inf"))}
    for bins in (256.0, 0.001, 1e6):
        got = {r.product_id: (r.n, r.p99) for r in scores.score_p99_hourly(spark, scratch, bins=bins).collect()}
        assert got == want


def test_moving_average_is_linear_in_the_ticks_of_a_symbol(spark, scratch):
    import time

    from keyline.plans import prices
    from keyline.sources.logs import SCHEMAS

    # Made-up ticks of one symbol within an hour, 30 milliseconds apart.
    n = 100_000
    at = F.timestamp_micros(F.lit(1_770_000_000_000_000) + F.col("id") * 30_000)
    ticks = spark.range(n).select(
        F.lit("stock-ticks").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), at.alias("timestamp"),
        F.lit("HOT").alias("symbol"), (F.col("id") % 7).cast("double").alias("price"), at.alias("ts"),
    )
    spark.createDataFrame([], SCHEMAS["price_ticks"]).unionByName(ticks).write.parquet(f"{scratch}/price_ticks.parquet")
    began = time.time()
    out = prices.price_moving_average(spark, scratch)
    last = out.orderBy(F.col("offset").desc()).first()
    assert last.ticks == n and abs(last.avg_price - sum(i % 7 for i in range(n)) / n) < 1e-9
    # A frame that is added up anew for every tick takes minutes here.
    assert time.time() - began < 60


def test_a_seek_is_saved_and_later_runs_start_from_it(spark, sf0001, scratch):
    end = sorted(map(str, offsets.replay_from_end(spark, sf0001, store=scratch).collect()))
    again = offsets.replay_from_positions(spark, sf0001, store=scratch)
    assert sorted(map(str, again.collect())) == end
    everything = offsets.replay_from_beginning(spark, sf0001, store=scratch).count()
    assert len(end) < everything == offsets.replay_from_positions(spark, sf0001, store=scratch).count()

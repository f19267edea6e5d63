"""Jobs with several outputs: what they write agrees with what they report."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from keyline.plans import archive, contacts, copartition, offsets, players, posts, prices
from keyline.sources.logs import once_per_position, read_table
from keyline.streaming import sentiment
from test_murmur_reference import murmur2_py
from oracle import rows_of_spark


def test_sentiment_service_accounts_for_every_post(spark, odd, scratch):
    log = read_table(spark, odd, "post_log")
    store = sentiment.sentiment_store(spark, scratch)
    for part in (2, 0, 1, 2):  # in any order, one of them twice
        sentiment.publish_batch(store, log.where(F.col("offset") % 3 == part))
        store.unread(log)
        store.land(log.limit(3), into="crypto-sentiment")  # a batch that dies between its outputs
    ledger = {(row.partition, row.offset): row for row in store.read("ledger").collect()}
    assert len(ledger) == store.read("ledger").count() == once_per_position(log).count()
    published = store.read("crypto-sentiment")
    assert rows_of_spark(published) == rows_of_spark(posts.post_sentiment(spark, odd))
    assert sum(row.records for row in ledger.values()) == published.count()
    dead = {(row.partition, row.offset): row.reason for row in posts.post_dead_letters(spark, odd).collect()}
    for place, row in ledger.items():
        assert (row.outcome == "quarantined") == (row.reason is not None) and (row.outcome == "published") == (row.records > 0)
        assert dead.get(place) == (row.reason if row.reason != "required" else None)
    held = {(row.partition, row.offset): row.value for row in store.read("quarantine").collect()}
    values = {(row.partition, row.offset): row.value for row in log.collect()}
    assert held == {place: values[place] for place, row in ledger.items() if row.reason}
    assert {row.outcome for row in ledger.values()} >= {"published", "quarantined", "repost", "no_entity"}


def test_archived_days_are_replaced_and_read_back(spark, sf0001, scratch):
    first = rows_of_spark(archive.archive_topics(spark, sf0001, scratch, ["contact_log", "price_ticks"]))
    assert rows_of_spark(archive.archive_topics(spark, sf0001, scratch, ["contact_log"])) == first
    for table in ("contact_log", "price_ticks"):
        want = once_per_position(read_table(spark, sf0001, table))
        assert rows_of_spark(archive.read_archive(spark, scratch, table)) == rows_of_spark(want)


def test_groups_start_from_their_reset_positions(spark, odd, scratch):
    for target in (10, "earliest", "latest", "2026-02-20 12:00"):
        store = os.path.join(scratch, str(target)[:10])
        moved = offsets.reset_group_positions(spark, odd, target, store)
        mine = moved.where("topic = 'score-events'").select("group_id", "partition", "new_offset").collect()
        group = mine[0].group_id
        starts = {row.partition: row.new_offset for row in mine if row.group_id == group}
        read = offsets.replay_from_positions(spark, odd, group, store=store)
        want = [row for row in once_per_position(read_table(spark, odd, "score_events")).collect() if row.offset >= starts[row.partition]]
        assert sorted(map(str, read.collect())) == sorted(map(str, want))


def test_dead_letters_are_read_under_both_namings(spark, odd, scratch):
    found = {(row.partition, row.offset): row for row in posts.post_dead_letter_retry(spark, odd, scratch).collect()}
    dead = posts.post_dead_letters(spark, odd).collect()
    assert set(found) == {(row.partition, row.offset) for row in dead}
    recovered = 0
    for letter in dead:
        row = found[letter.partition, letter.offset]
        value = json.loads(letter.raw) if letter.reason == "incomplete" else {}
        lang = value["Lang"] if isinstance(value.get("Lang"), str) else value.get("lang")
        retweet = value["Retweet"] if isinstance(value.get("Retweet"), bool) else value.get("retweet")
        usable = isinstance(lang, str) and isinstance(retweet, bool)
        assert (row.reason, row.status) == (letter.reason, "recovered" if usable else "dead")
        assert (row.lang, row.retweet) == ((lang, retweet) if usable else (None, None))
        recovered += usable
    assert recovered and posts.valid_posts(spark, scratch).count() == recovered
    assert spark.read.parquet(f"{scratch}/quarantine").count() == len(dead) - recovered


def test_players_share_partitions_in_all_copied_logs(spark, odd, scratch):
    moved = copartition.copartition_player_logs(spark, odd, 5, scratch).collect()
    new = {(row.topic, row.source_partition, row.source_offset): (row.partition, row.offset) for row in moved}
    for table, player in copartition.PLAYER_LOGS.items():
        rows = sorted(once_per_position(read_table(spark, odd, table)).collect(), key=lambda row: (row.timestamp, row.partition, row.offset))
        filled, unknown = [0] * 5, 0
        for row in rows:
            if row[player] is None:
                target, unknown = unknown % 5, unknown + 1
            else:
                target = (murmur2_py(str(row[player]).encode()) & 0x7FFFFFFF) % 5
            assert new.pop((row.topic, row.partition, row.offset)) == (target, filled[target])
            filled[target] += 1
        copy = spark.read.parquet(f"{scratch}/{table}").drop("partition", "offset")
        copy = copy.withColumnsRenamed({"source_partition": "partition", "source_offset": "offset"}).select(read_table(spark, odd, table).columns)
        assert rows_of_spark(copy) == rows_of_spark(once_per_position(read_table(spark, odd, table)))
    assert not new


def test_jobs_write_what_they_report(spark, odd, scratch):
    report = contacts.contact_checked_export(spark, odd, f"{scratch}/checked")
    customers = spark.read.parquet(f"{scratch}/checked/customers")
    assert customers.columns == ["name", "ssn"]
    assert rows_of_spark(customers) == rows_of_spark(report.where("status = 'written'").select("name", "ssn"))
    lines = contacts.print_records(spark, odd, f"{scratch}/printed")
    assert spark.read.text(f"{scratch}/printed/console", lineSep="\n").count() >= lines.count()
    rejected = contacts.contact_binary_read(spark, odd, f"{scratch}/binary").where("status = 'rejected'")
    assert spark.read.parquet(f"{scratch}/binary/dead-letters").count() == rejected.count() > 0
    receipts = contacts.publish_records(spark, odd, folder=f"{scratch}/published")
    assert spark.read.parquet(f"{scratch}/published").count() == receipts.count() > 0
    posted = posts.post_ingest(spark, odd, f"{scratch}/posts").count()
    assert posted + spark.read.parquet(f"{scratch}/posts/output=dead-letters").count() == once_per_position(read_table(spark, odd, "post_log")).count()
    ends = {(row.topic, row.partition): row.next_offset for row in players.next_offsets(read_table(spark, odd, "price_ticks")).collect()}
    assert prices.retain_log_by_age(spark, odd, now="2027-01-01 00:00", folder=f"{scratch}/aged").count() == 0
    assert {(row.topic, row.partition): row.next_offset for row in spark.read.parquet(f"{scratch}/aged/next_offsets").collect()} == ends


def test_partitions_are_hashed_once_for_each_player(spark, monkeypatch):
    """The hash is costly, so it belongs to the distinct players and not to their records."""
    hashed = []
    by_key = copartition.routing.by_key
    monkeypatch.setattr(copartition.routing, "by_key", lambda key, n: hashed.append(n) or by_key(key, n))
    records = spark.range(1000).selectExpr("id", "nullif(id % 7, 0) AS player_id")
    found = copartition.routed(records, "player_id", 5)
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert hashed == [5] and all("Aggregate [" in step for step in steps if "lambdafunction" in step)
    assert found.count() == 1000 and found.where("new_partition is null").count() == found.where("player_id is null").count() == 143
    assert found.where("player_id is not null").select("player_id", "new_partition").distinct().count() == 6

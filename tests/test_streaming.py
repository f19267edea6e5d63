"""Streaming jobs: stops and restarts over growing input equal the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyline.plans import words
from keyline.sources.logs import SCHEMAS, once_per_position, read_table
from keyline.streaming import jobs
from tables import t, write


def _split(spark, src: str, dst: str, table: str, parts: int = 3) -> list:
    """Copy a table into ``parts`` files by log-append time, as a log lands,
    the last row of every file landing again in the next one."""
    rows = pq.read_table(os.path.join(src, f"{table}.parquet")).to_pylist()
    rows.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    cols = [f.name for f in SCHEMAS[table].fields]
    files = []
    for i in range(parts):
        lo, hi = len(rows) * i // parts, len(rows) * (i + 1) // parts
        chunk = [tuple(r[c] for c in cols) for r in rows[lo:hi]]
        if i > 0 and files:
            chunk.append(files[-1][-1])
        files.append(chunk)
    return files


def _land(spark, folder: str, table: str, chunk: list, i: int) -> None:
    name = f"{table}.parquet" if i == 0 else f"{table}-{i:04d}.parquet"
    path = write(spark, folder, table, chunk, file_name=name)
    os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def test_exactly_once_store_across_restarts(spark, sf001, scratch):
    land = os.path.join(scratch, "land")
    store = os.path.join(scratch, "store")
    chunks = _split(spark, sf001, land, "score_events")
    for i, chunk in enumerate(chunks):
        _land(spark, land, "score_events", chunk, i)
        got = jobs.exactly_once_store(spark, land, folder=store)
    want = once_per_position(read_table(spark, sf001, "score_events"))
    assert got.count() == want.count()
    assert sorted(got.collect()) == sorted(want.collect())
    positions = {(r.partition, r.next_offset) for r in jobs.stored_positions(spark, store).collect()}
    assert positions == {(r.partition, r.n) for r in want.groupBy("partition").agg((F.max("offset") + 1).alias("n")).collect()}


def test_replayed_store_batch_is_idempotent(spark, sf001, scratch):
    store = jobs.record_store(spark, scratch)
    batch = read_table(spark, sf001, "score_events").where(F.col("partition") == 0)
    first = batch.where(F.col("offset") < 100)
    jobs.store_batch(store, first)
    jobs.store_batch(store, first)  # the same batch again, as after a crash before the stream's own commit
    assert sorted(jobs.stored_records(spark, scratch).collect()) == sorted(once_per_position(first).collect())
    store.unread(batch, into="records")  # a batch that fails before its commit
    store = jobs.record_store(spark, scratch)
    assert sorted(jobs.stored_records(spark, scratch).collect()) == sorted(once_per_position(first).collect())
    jobs.store_batch(store, batch)  # later records, redelivering the first ones too
    jobs.store_batch(store, batch)
    assert sorted(jobs.stored_records(spark, scratch).collect()) == sorted(once_per_position(batch).collect())


def test_store_resumes_from_its_positions_without_a_checkpoint(spark, sf0001, scratch):
    store = os.path.join(scratch, "store")
    want = sorted(jobs.exactly_once_store(spark, sf0001, folder=store).collect())
    os.rename(os.path.join(store, "checkpoint"), os.path.join(scratch, "lost"))
    assert sorted(jobs.exactly_once_store(spark, sf0001, folder=store).collect()) == want
    assert jobs.record_store(spark, store).commits() == 2


def test_word_count_stream_resumes(spark, sf001, scratch):
    land = os.path.join(scratch, "land")
    out = os.path.join(scratch, "wc")
    for i, chunk in enumerate(_split(spark, sf001, land, "text_lines")):
        _land(spark, land, "text_lines", chunk, i)
        jobs.run_word_count(spark, land, out)
    got = sorted(jobs.published_counts(spark, out).collect())
    assert got == sorted(words.word_count(spark, sf001).collect())
    texts = jobs.word_store(spark, out).read("wordcount-output").groupBy("key").agg(F.max(F.col("value").cast("long")).cast("string").alias("value"))
    assert sorted(texts.collect()) == got
    again = jobs.reprocess_word_count(spark, land)
    assert sorted(again.collect()) == got
    assert sorted(jobs.published_counts(spark, out).collect()) == got


def test_resume_after_restart_reads_each_record_once(spark, sf001, scratch):
    land = os.path.join(scratch, "land")
    folder = os.path.join(scratch, "resume")
    for i, chunk in enumerate(_split(spark, sf001, land, "launch_events")):
        _land(spark, land, "launch_events", chunk, i)
        got = jobs.resume_after_restart(spark, land, folder=folder)
    want = once_per_position(read_table(spark, sf001, "launch_events")).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") + 1).alias("committed"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_drain_reads_everything_then_stops(spark, sf001, scratch):
    folder = os.path.join(scratch, "drain")
    got = jobs.drain_available(spark, sf001, folder=folder)
    assert sorted(got.collect()) == sorted(once_per_position(read_table(spark, sf001, "score_events")).collect())
    # A second run finds nothing new and leaves the output as it was.
    assert jobs.drain_available(spark, sf001, folder=folder).count() == got.count()


def test_window_grace_judges_each_record_by_those_before_it(spark, scratch):
    # Event times in offset order; 2 and 14 come after 100, when their windows have closed.
    for i, s in enumerate([1, 12, 3, 100, 2, 14, 98, 200]):
        row = ("score-events", 0, i, t(s), i, 1, 7, 1.0, t(s))
        _land(spark, scratch, "score_events", [row], i)
    for files in (1, 3, None):
        got = jobs.windowed_counts_with_grace(spark, scratch, size="10s", grace="5s", max_files_per_trigger=files)
        start = t(0).replace(tzinfo=None)
        counts = {(r.window_start.replace(tzinfo=None) - start).total_seconds(): (r.records, r.final) for r in got.collect()}
        assert counts == {0: (2, True), 10: (1, True), 90: (1, True), 100: (1, True), 200: (1, False)}


def test_window_grace_agrees_with_lateness_labels(spark, sf001):
    from keyline.plans import scores

    labels = scores.late_score_labels(spark, sf001).where("label != 'too_late'").groupBy("window_start").count()
    got = jobs.windowed_counts_with_grace(spark, sf001).groupBy("window_start").agg(F.sum("records"))
    assert sorted(got.collect()) == sorted(labels.collect())


def test_player_stats_stream_equals_batch_in_any_order_of_files(spark, sf0001, scratch):
    from keyline.plans import scores
    from oracle import rows_of_spark

    folder, chunks = os.path.join(scratch, "stats"), _split(spark, sf0001, scratch, "score_events")
    for i, chunk in enumerate(reversed(chunks)):
        _land(spark, scratch, "score_events", chunk, i)
        got = jobs.player_game_stats_stream(spark, scratch, folder=folder)
    assert rows_of_spark(got) == rows_of_spark(scores.player_game_stats(spark, sf0001))


def test_dedupe_stream_keeps_one_per_event_id(spark, sf001, scratch):
    got = jobs.dedupe_stream(spark, sf001, folder=os.path.join(scratch, "dd"))
    ids = [r.event_id for r in got.select("event_id").collect() if r.event_id is not None]
    assert len(ids) == len(set(ids))
    from keyline.plans import scores

    assert got.count() == scores.dedupe_scores(spark, sf001).count()


def test_price_alerts_over_restarts_and_files_out_of_order(spark, sf0001, scratch):
    from keyline.streaming import keyed

    folder, parts = os.path.join(scratch, "alerts"), _split(spark, sf0001, scratch, "price_ticks", parts=3)
    for i, part in enumerate((parts[1], parts[0], parts[2])):
        _land(spark, scratch, "price_ticks", part, i)
        got = keyed.price_move_alerts(spark, scratch, folder=folder, share=1 / 64, input_ends=i == 2)
    ticks = once_per_position(read_table(spark, sf0001, "price_ticks")).where("price > 0").orderBy("ts", "partition", "offset")
    kept, want = {}, []
    for tick in ticks.collect():
        reference, newest = kept.get(tick.symbol, (None, tick.ts))
        if reference is None or (tick.ts - newest).total_seconds() > 86400:
            reference = tick.price
        elif abs(tick.price - reference) >= reference / 64:
            want.append((tick.partition, tick.offset, tick.symbol, tick.ts, tick.price, reference))
            reference = tick.price
        kept[tick.symbol] = reference, tick.ts
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def _folder_table(spark, src: str, dst: str, table: str) -> None:
    """The table as a folder of part files, in no order of time, and one file appended later."""
    rows = read_table(spark, src, table)
    rows.where("offset % 5 != 0").repartition(3).write.parquet(os.path.join(dst, f"{table}.parquet"))
    rows.where("offset % 5 = 0").coalesce(1).write.parquet(os.path.join(dst, f"{table}-0001.parquet"))


def test_streams_read_folders_and_lose_nothing_out_of_order(spark, sf0001, scratch):
    from keyline.plans import scores

    for table in ("score_events", "launch_events", "text_lines"):
        _folder_table(spark, sf0001, scratch, table)
        assert read_table(spark, scratch, table).count() == read_table(spark, sf0001, table).count()
    want = sorted(once_per_position(read_table(spark, sf0001, "score_events")).collect())
    assert sorted(jobs.drain_available(spark, scratch).collect()) == want
    assert sorted(jobs.exactly_once_store(spark, scratch, max_files_per_trigger=1).collect()) == want
    assert sorted(jobs.streaming_word_count(spark, scratch).collect()) == sorted(words.word_count(spark, sf0001).collect())
    progress = jobs.resume_after_restart(spark, scratch, max_files_per_trigger=1)
    assert progress.agg(F.sum("records")).first()[0] == once_per_position(read_table(spark, sf0001, "launch_events")).count()
    kept = jobs.dedupe_stream(spark, scratch, max_files_per_trigger=1)
    assert sorted(map(str, kept.collect())) == sorted(map(str, scores.dedupe_scores(spark, sf0001).collect()))


def test_older_files_that_land_last_are_taken(spark, scratch):
    rows = [("score-events", 0, i, t(i * 40_000), i, 1, 7, 1.0, t(i * 40_000)) for i in range(15)]
    store, drained = os.path.join(scratch, "store"), os.path.join(scratch, "drained")
    for i, chunk in enumerate((rows[5:], rows[:6])):
        _land(spark, scratch, "score_events", chunk, i)
        assert jobs.exactly_once_store(spark, scratch, folder=store).count() == (10, 15)[i]
        assert jobs.drain_available(spark, scratch, folder=drained).count() == (10, 15)[i]


def test_event_ids_are_remembered_for_a_while_only(spark, scratch):
    def row(offset: int, seconds: float, event_id: int | None) -> tuple:
        return "score-events", 0, offset, t(seconds), event_id, 1, 7, 1.0, t(seconds)

    batches = [
        [row(10, 1000, 1), row(11, 1010, 1), row(12, 1020, None)],
        [row(13, 1050, 1), row(14, 1075, 2), row(15, 1075, None)],  # a copy of the batch before
        [row(16, 2000, 3)],
        [row(9, 990, 1), row(8, 980, 4), row(7, 970, 4)],  # lands late: the first of two settled ids
        [row(17, 1990, 3), row(18, 2001, 3)],  # out of order, but not late
    ]
    store = jobs.dedupe_store(spark, os.path.join(scratch, "store"))
    for batch in batches:
        rows = spark.createDataFrame(batch, SCHEMAS["score_events"])
        jobs.dedupe_batch(store, rows, "1m")
        jobs.dedupe_batch(store, rows, "1m")  # a batch that is read again
    assert sorted(row.offset for row in jobs.deduped_records(store).collect()) == [7, 9, 12, 14, 15, 17]
    assert [row.offset for row in store.read("remembered").collect()] == [17]
    assert sorted(row.offset for row in store.read("late").collect()) == [7, 8, 9]

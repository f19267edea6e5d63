"""Streaming jobs over the log folders.

Every job reads a table's folder as a file stream under its declared schema and keeps
what it has made in a table store (see ``store``), together with the log positions that it has
read, as ranges of offsets.  A record or a copy of one may land at any time, in any file.  A
batch replayed after a crash, or read again with a new checkpoint, changes nothing.

Run with ``trigger="available_now"`` (the default here) a job processes what
is in the folder when it starts and stops by itself; with a processing-time
trigger it runs until stopped.  Restarting with the same ``folder`` resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import bucket, micros
from keyline.plans.scores import dedupe_by_id, window_end, with_high
from keyline.plans.words import STOP_WORD, words_of
from keyline.session import job_folder
from keyline.sources.logs import LOG_POSITION, SCHEMAS, read_stream
from keyline.streaming.run import each_batch
from keyline.streaming.store import POSITIONS, Keyed, TableStore


def _folder(spark: SparkSession, job: str, folder: str | None) -> str:
    return folder or job_folder(spark, job)


# -- storing a log exactly once -------------------------------------------------


def record_store(spark: SparkSession, folder: str, table: str = "score_events") -> TableStore:
    """The store of ``exactly_once_store`` and ``drain_available``."""
    return TableStore(spark, folder, outputs={"records": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table])})


def store_batch(store: TableStore, batch: DataFrame) -> None:
    """Store the records that the store hasn't read yet, together with their positions."""
    store.commit(read=store.unread(batch, into="records"))


def stored_records(spark: SparkSession, folder: str, table: str = "score_events") -> DataFrame:
    return record_store(spark, folder, table).read("records")


def stored_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Next offset to read per topic and partition."""
    read = TableStore(spark, folder).read(POSITIONS)
    return read.groupBy("topic", "partition").agg((F.max("last") + 1).alias("next_offset"))


def exactly_once_store(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table: str = "score_events",
    max_files_per_trigger: int | None = None,
    trigger: str | None = "available_now",
) -> DataFrame:
    """Store records together with the positions read, in one commit per batch.

    What a run has still to read follows from the stored positions alone.  The stream's checkpoint
    only spares it from opening old files again; without one, nothing is lost or repeated.
    """
    folder = _folder(spark, "exactly_once_store", folder)
    store = record_store(spark, folder, table)
    each_batch(read_stream(spark, data_dir, table, max_files_per_trigger), folder, lambda batch: store_batch(store, batch), trigger)
    return store.read("records")


def drain_available(
    spark: SparkSession, data_dir: str, folder: str | None = None, table: str = "score_events"
) -> DataFrame:
    """Read everything the log holds at start, then stop; a later run reads on from there."""
    return exactly_once_store(spark, data_dir, _folder(spark, "drain_available", folder), table)


# -- resume after restart ----------------------------------------------------


def resume_after_restart(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table: str = "launch_events",
    max_files_per_trigger: int | None = None,
    trigger: str | None = "available_now",
) -> DataFrame:
    """Consume a log with committed progress; each run starts after the last commit.

    Returns, per partition, the records processed, their first and last offset, and the committed position.
    """
    folder = _folder(spark, "resume_after_restart", folder)
    store = TableStore(spark, folder)

    def step(batch: DataFrame) -> None:
        store.commit(read=store.unread(batch.select(*LOG_POSITION)))

    each_batch(read_stream(spark, data_dir, table, max_files_per_trigger), folder, step, trigger)
    return store.read(POSITIONS).groupBy("partition").agg(
        F.sum(F.col("last") - F.col("first") + 1).alias("records"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") + 1).alias("committed"),
    )


# -- windowed counts with grace ----------------------------------------------


_COUNTED = "topic string, partition int, window long, product_id long, records long, newest long"


def _count_on_time(store: TableStore, batch: DataFrame, size_us: int, grace_us: int) -> None:
    fresh = store.unread(batch.select("topic", "partition", "offset", "ts", "product_id"))
    # One row per log partition: the newest event time of the batches before this one.
    newest = store.read("counts").groupBy("topic", "partition").agg(F.max("newest").alias("_past"))
    rows = with_high(fresh).join(F.broadcast(newest), ["topic", "partition"], "left").withColumn("high", F.greatest("high", "_past"))
    on_time = F.col("high").isNull() | (F.col("high") < window_end("ts", size_us) + F.lit(grace_us))
    counted = rows.groupBy("topic", "partition", bucket("ts", size_us).alias("window"), "product_id").agg(
        F.count(F.when(on_time, 1)).alias("records"), F.unix_micros(F.max("ts")).alias("newest")
    )
    store.commit(add={"counts": counted}, read=fresh)


def windowed_counts_with_grace(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    size: str = "1h",
    grace: str = "10m",
    trigger: str | None = "available_now",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly score counts per game that accept late records for ``grace``, then finalize.

    A record counts unless an earlier one of its log partition has an event time at
    or past the end of the record's window plus ``grace``.  The rule looks at each
    record by itself, so the counts don't depend on how the log was cut into
    micro-batches.  All windows are returned; ``final`` tells those that no later
    record of the partitions seen so far can change.
    """
    folder = _folder(spark, "windowed_counts_with_grace", folder)
    size_us, grace_us = micros(size), micros(grace)
    store = TableStore(spark, folder, outputs={"counts": _COUNTED})
    scores = read_stream(spark, data_dir, "score_events", max_files_per_trigger)
    each_batch(scores, folder, lambda batch: _count_on_time(store, batch, size_us, grace_us), trigger)
    counted = store.read("counts")
    newest = counted.groupBy("topic", "partition").agg(F.max("newest").alias("newest"))
    passed = newest.agg(F.min("newest")).first()[0]
    windows = counted.groupBy("window", "product_id").agg(F.sum("records").alias("records")).where("records > 0")
    end = (F.col("window") + 1) * F.lit(size_us)
    return windows.select(
        F.timestamp_micros(F.col("window") * F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(end).alias("window_end"),
        "product_id",
        "records",
        (end + F.lit(grace_us) <= F.lit(passed).cast("long")).alias("final"),
    )


# -- word count --------------------------------------------------------------


def word_store(spark: SparkSession, folder: str) -> TableStore:
    """``counts`` of all words so far, and what was published to ``wordcount-output``."""
    return TableStore(spark, folder, {"counts": Keyed("word string, n long", ["word"])}, {"wordcount-output": "key string, value string"})


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _count_words(store: TableStore, batch: DataFrame) -> None:
    lines = store.unread(batch)
    words = words_of(lines).where(F.col("word") != STOP_WORD)
    fresh = store.land(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    total = fresh.join(store.read("counts").withColumnRenamed("n", "before"), "word", "left")
    total = total.select(F.col("word").alias("key"), (F.col("n") + F.coalesce("before", F.lit(0))).cast("string").alias("value"))
    store.commit(merge={"counts": (fresh, _sum_counts)}, add={"wordcount-output": total}, read=lines)


def published_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published count of every word."""
    return word_store(spark, folder).read("counts").select(F.col("word").alias("key"), F.col("n").cast("string").alias("value"))


def run_word_count(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    trigger: str | None = "available_now",
):
    """The running word count: text lines in, each word's latest count out as text.

    Every micro-batch publishes the counts that it changed.  A stop and restart neither
    loses a line nor counts one twice.
    """
    store = word_store(spark, folder)
    return each_batch(read_stream(spark, data_dir, "text_lines", max_files_per_trigger), folder, lambda batch: _count_words(store, batch), trigger)


def streaming_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = _folder(spark, "word_count", folder)
    run_word_count(spark, data_dir, folder)
    return published_counts(spark, folder)


def reprocess_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-run the word count over all retained input from the earliest offsets,
    with empty state: a new store each time, so an earlier run's output is never read or touched."""
    return streaming_word_count(spark, data_dir, job_folder(spark, "reprocess_word_count"))


# -- per-player folds --------------------------------------------------------

STATS = Keyed(
    "player_id long, product_id long, plays long, scored long, total double, best double, "
    "last struct<timestamp: timestamp, partition: int, offset: bigint, score: double>",
    ["player_id", "product_id"],
)


def _merge_stats(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("plays", "scored", "total")]
    return rows.groupBy("player_id", "product_id").agg(*sums, F.max("best").alias("best"), F.max("last").alias("last"))


def _fold_scores(store: TableStore, batch: DataFrame) -> None:
    fresh = store.unread(batch.select(*LOG_POSITION, "timestamp", "player_id", "product_id", "score"))
    scored = F.col("score").isNotNull()
    one = fresh.where("player_id is not null").select(
        "player_id",
        "product_id",
        F.lit(1).cast("long").alias("plays"),
        scored.cast("long").alias("scored"),
        F.col("score").alias("total"),
        F.col("score").alias("best"),
        F.when(scored, F.struct("timestamp", "partition", "offset", "score")).alias("last"),
    )
    store.commit(merge={"stats": (_merge_stats(one), _merge_stats)}, read=fresh)


def player_game_stats_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: str | None = "available_now",
) -> DataFrame:
    """Plays, total, best and latest score per player and game, kept up to date as scores land.

    A batch is folded first and its folds are merged with the stored ones, so the result is
    that of the batch job in whatever order the files land.
    """
    folder = _folder(spark, "player_game_stats_stream", folder)
    store = TableStore(spark, folder, {"stats": STATS})
    each_batch(read_stream(spark, data_dir, "score_events", max_files_per_trigger), folder, lambda batch: _fold_scores(store, batch), trigger)
    return store.read("stats").select("player_id", "product_id", "plays", "scored", "total", "best", F.col("last.score").alias("last_score"))


# -- retry de-duplication ----------------------------------------------------

_SCORES = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS["score_events"])


def dedupe_store(spark: SparkSession, folder: str) -> TableStore:
    """Records whose event ids are remembered, those that are ``settled``, and ``late`` ones that may repeat a settled id."""
    return TableStore(spark, folder, {"remembered": Keyed(_SCORES, ["event_id"])}, {"settled": _SCORES, "late": _SCORES})


def _newest(rows: DataFrame) -> int | None:
    return rows.agg(F.max(F.unix_micros("timestamp"))).first()[0]


def dedupe_batch(store: TableStore, batch: DataFrame, retries_within: str) -> None:
    span, age = micros(retries_within), F.unix_micros("timestamp")
    fresh, remembered = store.unread(batch.select(*SCHEMAS["score_events"].names)), store.read("remembered")
    newest = _newest(remembered)
    # A copy of an older record than this may have been forgotten.
    late = F.coalesce(F.col("event_id").isNotNull() & (age < F.lit(None if newest is None else newest - span)), F.lit(False))
    firsts = store.land(dedupe_by_id(remembered.unionByName(fresh.where(~late))))
    # ``newest`` is a first record, so the log may be a span ahead of it; a record in time is at most
    # another span behind it, and its copy one more.
    named = F.col("event_id").isNotNull()
    recent = named & (age >= (_newest(firsts.where(named)) or 0) - 3 * span)
    store.commit(replace={"remembered": firsts.where(recent)}, add={"settled": firsts.where(~recent), "late": fresh.where(late)}, read=fresh)


def deduped_records(store: TableStore) -> DataFrame:
    """The first record of every event id so far, and all records without one."""
    kept, late = store.read("settled").unionByName(store.read("remembered")), store.read("late")
    ids = late.select("event_id").distinct()
    again = dedupe_by_id(kept.join(ids, "event_id", "left_semi").unionByName(late))
    return kept.join(ids, "event_id", "left_anti").unionByName(again).select(*SCHEMAS["score_events"].names)


def dedupe_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trigger: str | None = "available_now",
    max_files_per_trigger: int | None = None,
    retries_within: str = "1h",
) -> DataFrame:
    """Drop producer-retry copies by event id as a stream.

    Event ids are remembered for three times ``retries_within`` of log time, the longest that a
    producer goes on sending a record again; so what a batch is compared with doesn't grow with the log.
    Records that land later than that are set aside and compared with all others when the
    result is read.  Files may land in any order, and records without an event id are all kept.
    """
    folder = _folder(spark, "dedupe_scores_stream", folder)
    store = dedupe_store(spark, folder)
    stream = read_stream(spark, data_dir, "score_events", max_files_per_trigger)
    each_batch(stream, folder, lambda batch: dedupe_batch(store, batch, retries_within), trigger)
    return deduped_records(store)

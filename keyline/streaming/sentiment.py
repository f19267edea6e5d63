"""The entity-sentiment job as a service: a restartable stream with one outcome for every post.

Each batch publishes sentiment records, quarantines what can't be used, and writes one line
per post into a ledger.  All three appear with one commit, together with the positions read, so
a crash between two outputs loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans import posts
from keyline.session import job_folder
from keyline.sources.logs import read_stream
from keyline.streaming.run import each_batch
from keyline.streaming.store import TableStore

OUTPUTS = {
    "crypto-sentiment": "partition int, offset long, key binary, created_at long, id long, entity string, text string, "
    "sentiment_score double, sentiment_magnitude double, salience double",
    "quarantine": "partition int, offset long, reason string, value binary",
    "ledger": "partition int, offset long, outcome string, reason string, records long",
}
#: Fields that a sentiment record takes from its post.
_FROM_POST = ("created_at", "id", "text")


def sentiment_store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, folder, outputs=OUTPUTS)


def publish_batch(store: TableStore, batch: DataFrame, translate: Callable[[Column, Column], Column] = posts.identity_translation) -> None:
    """Publish, quarantine and account for the posts of a batch that no earlier batch has read."""
    missing = F.greatest(*[F.col(name).isNull() for name in _FROM_POST])
    reason = F.coalesce("reason", F.when(~F.col("retweet") & missing, "required"))
    fresh = store.unread(batch)
    read = store.land(posts.classify(fresh).withColumn("reason", reason))

    usable = read.where("reason is null").drop("reason")
    scored = posts.score_entities(posts.branch_and_translate(usable, translate))
    published = store.land(scored.select(*posts.SENTIMENT_COLUMNS), into="crypto-sentiment")
    records = published.groupBy(F.col("partition").alias("_p"), F.col("offset").alias("_o")).agg(F.count("*").alias("records"))
    counted = read.join(records, (F.col("partition") == F.col("_p")) & (F.col("offset") == F.col("_o")), "left")
    outcome = (
        F.when(F.col("reason").isNotNull(), "quarantined").when(F.col("retweet"), "repost").when(F.col("records").isNull(), "no_entity").otherwise("published")
    )
    ledger = counted.select("partition", "offset", outcome.alias("outcome"), "reason", F.coalesce("records", F.lit(0)).alias("records"))
    store.commit(add={"quarantine": read.where("reason is not null"), "ledger": ledger}, read=fresh)


def sentiment_publish_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: str | None = "available_now",
    translate: Callable[[Column, Column], Column] = posts.identity_translation,
) -> DataFrame:
    """Run the sentiment service over the post log and return its ledger.

    A post's outcome is ``published`` with its number of records, ``no_entity``, ``repost``, or ``quarantined`` with a reason.
    """
    folder = folder or job_folder(spark, "sentiment_publish_stream")
    store = sentiment_store(spark, folder)
    stream = read_stream(spark, data_dir, "post_log", max_files_per_trigger)
    each_batch(stream, folder, lambda batch: publish_batch(store, batch, translate), trigger)
    return store.read("ledger")

"""Publishing of sentiment, and the hooks for translation and language analysis."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from keyline.plans import posts
from tables import t, write

# Posts made up for the tests: position, and the fields of the JSON value.
POSTS = [
    {"CreatedAt": 1, "Id": 10, "Lang": "en", "Retweet": False, "Text": "ethereum good good bad", "Username": "a"},
    {"CreatedAt": 2, "Id": 11, "Lang": "de", "Retweet": False, "Text": "crypt bad", "Username": "b"},
    {"CreatedAt": None, "Id": 12, "Lang": "en", "Retweet": False, "Text": "crypt and ethereum", "Username": "c"},
    {"CreatedAt": 4, "Id": 13, "Lang": None, "Retweet": False, "Text": "crypt", "Username": "d"},
    {"CreatedAt": 5, "Id": 14, "Lang": "en", "Retweet": True, "Text": "crypt", "Username": "e"},
    {"CreatedAt": 6, "Id": 15, "Lang": "en", "Retweet": False, "Text": "win for New Harbor and @Zoe, says #zoe", "Username": "f"},
]


def _land(spark, folder):
    rows = [("tweets", 0, i, t(i), b"k", json.dumps(post).encode()) for i, post in enumerate(POSTS)]
    write(spark, folder, "post_log", [*rows, ("tweets", 0, 9, t(9), b"k", b"not json")])


def test_sentiment_is_published_and_the_rest_quarantined(spark, scratch):
    _land(spark, scratch)
    out = f"{scratch}/out"
    found = {(r.id, r.entity, r.sentiment_magnitude) for r in posts.post_sentiment(spark, scratch, out).collect()}
    assert found == {(10, "ethereum", 3.0), (11, "crypt", 1.0)}
    assert spark.read.parquet(f"{out}/crypto-sentiment").count() == 2
    held = {(r.offset, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert held == {(2, "refused"), (3, "incomplete"), (9, "unparseable")}


def test_translator_and_analyzer_are_called(spark, scratch):
    _land(spark, scratch)
    shout = posts.translate_posts(spark, scratch, translate=lambda text, lang: F.concat(lang, F.lit(":"), F.upper(text)))
    assert [(r.id, r.key, r.text) for r in shout.collect()] == [(11, b"b", "de:CRYPT BAD")]
    lengths = posts.entity_sentiment_service(spark, scratch, analyze=lambda p: p.select("id", F.length("text").alias("n")))
    assert (11, 9) in {tuple(r) for r in lengths.collect()}


def test_default_analyzer_finds_names(spark, scratch):
    _land(spark, scratch)
    found = {(r.entity, round(r.salience, 3), r.sentiment_score) for r in posts.entity_sentiment_service(spark, scratch).where("id = 15").collect()}
    assert found == {("new harbor", 0.333, 1.0), ("zoe", 0.667, 1.0)}

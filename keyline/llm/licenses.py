"""Find licence notices in texts with a positional index of rare words.

Licence phrases and notices are templates.  An index holds each template word with
its position and its inverse document frequency in the texts at hand.  Each text
looks up the rarest template words that it holds itself, and for each template as many
as it takes for the others to be too light to make a notice.  So no notice is missed, and
a text whose words are too light together looks up nothing.  A match at word ``i``
for position ``p`` proposes a notice that starts at word ``i - p``.  At each proposed
start the remaining postings are intersected by relative position, and the notice counts
if the matched words hold enough of its weight and all words of its key phrase stand
in place.  Phrases have to match in full.

Texts are cut into words of letters and digits, and A-Z equal a-z.  Null and empty
texts have no words and no labels.  Equal texts are searched once and repeated rows
get equal results.  Other columns play no part.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.session import job_folder

#: Phrases that name a licence, with its label; every place where one stands is reported.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Opening words of licence notices, the label of each, and the key phrase that must stand in it.
NOTICES = (
    ("released under the mit license", "mit", "mit license"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", "permission is hereby granted free of charge"),
    ("licensed under the apache license version 2 0", "apache-2.0", "apache license version 2 0"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0", "general public license version 3"),
    ("this work is licensed under the gnu general public license version 2", "gpl-2.0", "general public license version 2"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl", "gnu general public license"),
    ("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "lgpl", "gnu lesser general public license"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", "redistribution and use in source and binary forms"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc", "permission to use copy modify"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0", "mozilla public license"),
    ("this is free and unencumbered software released into the public domain", "unlicense", "free and unencumbered software"),
    ("licensed under cc by 4 0", "cc-by-4.0", "cc by 4 0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0", "cc by sa 4 0"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0", "cc by nc 4 0"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by-4.0", "creative commons attribution 4 0"),
)

#: Least share of a notice's weight that has to stand in place.
LEAST_SHARE = 0.75

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


_POSTING = "template int, word string, position int, label string, whole boolean, share double, needed boolean, n_needed int"
_TEMPLATE = "template int, least double, words array<struct<word string, share double>>"


def _position(words: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def _index(templates: list[tuple[str, str, str, bool]], weights: dict[str, float]) -> tuple[list[dict], list[dict]]:
    """Postings of all template words, and each template's different words with their share of its weight, the lightest first."""
    postings, contents = [], []
    for number, (text, label, key, whole) in enumerate(templates):
        words, phrase = text.split(), key.split()
        begin, weight = _position(words, phrase), sum(weights[word] for word in words)
        shares = dict.fromkeys(words, 0.0)
        for position, word in enumerate(words):
            share, needed = weights[word] / weight, begin <= position < begin + len(phrase)
            shares[word] += share
            postings.append(dict(template=number, word=word, position=position, label=label, whole=whole, share=share, needed=needed, n_needed=len(phrase)))
        lightest = [dict(word=word, share=share) for word, share in sorted(shares.items(), key=lambda item: (item[1], item[0]))]
        # Sums of shares may differ in their last digits.
        contents.append(dict(template=number, least=(1 if whole else LEAST_SHARE) - 1e-9, words=lightest))
    return postings, contents


def _lookups(templates: Column, known: str) -> Column:
    """Templates and words that a text with the ``known`` words has to look up."""

    def of_template(template: Column) -> Column:
        def heavier(sofar: Column, item: Column) -> Column:
            weight = sofar["weight"] + item["share"]
            pair = F.struct(template["template"].alias("template"), item["word"].alias("word"))
            enough = weight >= template["least"]
            return F.struct(weight.alias("weight"), F.when(enough, F.array_append(sofar["found"], pair)).otherwise(sofar["found"]).alias("found"))

        none = F.struct(F.lit(0.0).alias("weight"), F.array().cast("array<struct<template int, word string>>").alias("found"))
        held = F.filter(template["words"], lambda item: F.array_contains(known, item["word"]))
        return F.aggregate(held, none, heavier, lambda sofar: sofar["found"])

    return F.flatten(F.transform(templates, of_template))


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str, str]] = NOTICES,
) -> DataFrame:
    """One row per document.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and
    largest start of the places of ``phrases``; ``base_labels`` and ``labels``: sorted
    labels of the phrases, and of phrases and notices; ``score``: 1 if a phrase stands
    in the text, else the largest matched share of a notice found, or 0.
    """
    spark = docs.sparkSession
    templates = [(*row, row[0], True) for row in phrases] + [(*row, False) for row in notices]
    vocabulary = sorted({word for text, *_ in templates for word in text.split()})

    # Texts are read once; from here on only their template words count.
    texts = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    # lower() would make the Kelvin sign a k.  No template has a word with the letter that stands in for it.
    lowered = F.lower(F.replace("text", F.lit("\u212a"), F.lit("\u0138")))
    texts = texts.withColumn("words", F.array_remove(F.split(lowered, _BETWEEN_WORDS), ""))
    placed = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    hits = F.filter(placed, lambda hit: hit["word"].isin(vocabulary)).alias("hits")
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary))).alias("known")
    folder = job_folder(spark, "license-words")
    texts.select("doc_id", F.size("words").cast("long").alias("n_words"), F.sha2("text", 256).alias("digest"), known, hits).write.parquet(folder)
    texts = spark.read.parquet(folder)

    # In how many texts each licence word occurs: a row for each word of the templates at most.
    seen = texts.select(F.explode(F.array_append("known", F.lit(""))).alias("word")).groupBy("word").count()
    found = {row["word"]: row["count"] for row in seen.collect()}
    weights = {word: math.log((found.get("", 0) + 1) / (found.get(word, 0) + 1)) + 0.01 for word in vocabulary}
    postings, contents = _index(templates, weights)
    index = F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(postings)), f"array<struct<{_POSTING}>>"))))

    contents = F.from_json(F.lit(json.dumps(contents)), f"array<struct<{_TEMPLATE}>>")
    texts = texts.withColumn("asked", _lookups(contents, "known"))
    candidates = texts.where(F.size("asked") > 0).select("digest", "asked", "hits").dropDuplicates(["digest"])
    words = candidates.select("digest", F.inline("hits"))
    asked = candidates.select("digest", "hits", F.inline("asked"))
    asked = asked.select("digest", "template", "word", F.explode(F.filter("hits", lambda hit: hit["word"] == F.col("word"))["at"]).alias("at"))
    starts = asked.join(index, ["template", "word"]).select("digest", "template", (F.col("at") - F.col("position")).alias("start"))
    expected = starts.distinct().join(index, "template").withColumn("at", F.col("start") + F.col("position"))
    matched = expected.join(words, ["digest", "at", "word"])
    matched = matched.groupBy("digest", "template", "start", "label", "whole", "n_needed").agg(
        F.sum("share").alias("share"), F.sum(F.col("needed").cast("int")).alias("stand")
    )
    matched = matched.where((F.col("stand") == F.col("n_needed")) & (F.col("share") >= LEAST_SHARE))
    place = F.when(F.col("whole"), F.col("start")).cast("long")
    results = matched.groupBy("digest").agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        F.collect_set(F.when(F.col("whole"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max(F.when(F.col("whole"), 1.0).otherwise(F.least("share", F.lit(1.0)))).alias("score"),
    )
    # Texts that look up nothing match nothing, but need keys that spread them over the join's tasks.
    spread = F.concat(F.lit("-"), F.xxhash64("doc_id", "digest"))
    key = F.when(F.size("asked") > 0, F.col("digest")).otherwise(spread).alias("digest")
    joined = texts.select("doc_id", "n_words", key).join(results, "digest", "left")
    listed = [F.coalesce(F.concat_ws(",", F.array_sort(name)), F.lit("")).alias(name) for name in ("base_labels", "labels")]
    counted = F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base")
    return joined.select("doc_id", "n_words", counted, "first_word", "last_word", *listed, F.coalesce("score", F.lit(0.0)).alias("score"))

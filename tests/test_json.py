"""JSON texts count only if nothing follows the value."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyline.functions import json as J


def test_only_whole_values_parse(spark):
    # Deliberately corrupted texts, made up for this test.
    good = ['{"a": 1}', ' {"a": 1} ', "[]", "3", '{"a": "]"}']
    good += ['{"a": 1, "a": 2}', ' {"a": {"b": 1}, "c": "x", "a": null} ']
    bad = ['{"a": 1} junk', '{"a": 1},{"b": 2}', '{"a": 1},"end"]', '{"a": 1}]', '{"a": 1, "a": 2} junk', '{"a": 1, "a": 2},{}', "{'a': 1, 'a': 2}", "", "{", None]
    frame = spark.createDataFrame([(text, text in good) for text in good + bad], "text string, ok boolean")
    found = frame.select("text", "ok", J.parse(F.col("text")).isNotNull().alias("parsed")).collect()
    assert [row for row in found if row.ok != row.parsed] == []


def test_the_last_of_repeated_fields_counts_and_numbers_are_whole_texts(spark, scratch):
    from keyline.plans import contacts, posts
    from tables import t, write

    # Made-up records.
    values = ['{"Id":1,"Id":2,"Lang":"en"}', '{"Id":"12"}', '{"Id":"12\\n"}', '{"Id":3,"Lang":"en","Lang":4}']
    write(spark, scratch, "post_log", [("tweets", 0, i, t(i), None, value.encode()) for i, value in enumerate(values)])
    found = posts.post_ingest(spark, scratch).orderBy("offset").select("id", "lang").collect()
    assert [tuple(row) for row in found] == [(2, "en"), (12, None), (None, None), (3, None)]
    values = ['{"name":"a","name":"b","ssn":"1"}', '{"name":"c","ssn":"2","ssn":3}']
    rows = [("customer-contacts", 0, i, t(i), b"k", 1, value.encode()) for i, value in enumerate(values)]
    write(spark, scratch, "contact_log", [*rows, ("customer-country\n", 0, 9, t(9), b"k", None, b"x")])
    found = {row.offset: row.asDict() for row in contacts.contact_checked_export(spark, scratch).collect()}
    assert found[0]["name"] == "b" and found[1].get("name") != "c"
    assert contacts.topics_scan(spark, scratch).count() == 2

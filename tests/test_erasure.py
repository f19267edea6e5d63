"""Erasing deleted customers from the customer log, against a plain version."""

from __future__ import annotations

import json

import pytest

from keyline.plans.contacts import binary_contacts
from keyline.plans.erasure import erase_deleted_customers
from keyline.sources.logs import read_table
from oracle import rows_of_spark
from tables import t, write

TOPICS = ["customer-country", "customer-contacts", "customer-binary"]


def plainly_erased(rows, binary_names):
    """Report and positions that go, from all rows of the log and the names in binary records by position."""

    def customer(row):
        if row.key is not None:
            return bytes(row.key).decode("utf-8", "replace")
        if row.topic == TOPICS[2]:
            return binary_names[row.partition, row.offset]
        try:
            value = json.loads(bytes(row.value).decode()) if row.topic == TOPICS[1] and row.value is not None else None
        except ValueError:
            return None
        name = value.get("name") if isinstance(value, dict) else None
        return name if isinstance(name, str) else None

    last = {}
    for row in rows:
        if row.topic == TOPICS[0] and row.key is not None and row.value is None:
            last[customer(row)] = max(last.get(customer(row), (row.timestamp, -1, -1)), (row.timestamp, row.partition, row.offset))
    gone = set()
    for row in rows:
        deletion = last.get(customer(row))
        itself = deletion and (row.topic, row.partition, row.offset) == (TOPICS[0], *deletion[1:])
        if deletion and row.timestamp <= deletion[0] and not itself:
            gone.add((customer(row), row.topic, row.partition, row.offset))
    report = {(who, when[0], *(sum(g[:2] == (who, topic) for g in gone) for topic in TOPICS)) for who, when in last.items()}
    return report, {g[1:] for g in gone}


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_erases_what_a_plain_version_does(spark, data, scratch, request):
    data = request.getfixturevalue(data)
    log = read_table(spark, data, "contact_log")
    names = {(row.partition, row.offset): row.name for row in binary_contacts(spark, data).collect()}
    want, gone = plainly_erased(log.collect(), names)
    found = [tuple(row) for row in erase_deleted_customers(spark, data, f"{scratch}/once").collect()]
    assert len(found) == len(want) and set(found) == want and gone
    kept = rows_of_spark(read_table(spark, f"{scratch}/once", "contact_log"))
    assert kept == [row for row in rows_of_spark(log) if row[:3] not in gone]

    again = erase_deleted_customers(spark, f"{scratch}/once", f"{scratch}/twice").collect()
    assert {row[:2] for row in again} == {row[:2] for row in want} and not any(sum(row[2:]) for row in again)


def test_records_without_a_key_and_equal_times(spark, scratch):
    country, contacts, binary = TOPICS
    # Customers made up for this test.
    rows = [
        (country, 0, 0, t(5), b"Ada", None, b"UK"),
        (country, 0, 1, t(5), b"Ada", None, None),  # deleted twice at once: only the later one stays
        (country, 1, 0, t(5), b"Ada", None, None),
        (country, 1, 1, t(6), b"Ada", None, b"FR"),  # back again
        (country, 0, 2, t(9), b"ada", None, b"UK"),  # somebody else
        (country, 0, 3, t(9), None, None, None),  # deletes nobody
        (contacts, 0, 0, t(1), None, 1, b'{"name": "Ada", "ssn": "1"}'),
        (contacts, 0, 0, t(1), None, 1, b'{"name": "Ada", "ssn": "1"}'),  # landed twice
        (contacts, 0, 1, t(1), None, 1, b'{"name": ["Ada"], "ssn": "1"}'),
        (contacts, 0, 2, t(1), b"Bob", 1, b'{"name": "Ada", "ssn": "1"}'),  # the key decides
        (binary, 0, 0, t(5), None, None, bytes([0, 0, 0, 7, 0, 0, 0, 3]) + b"Ada"),
        (binary, 0, 1, t(5), None, None, bytes([0, 0, 0, 7, 0, 0, 0, 4]) + b"Ada"),  # malformed: nobody's
        (binary, 0, 2, t(7), None, None, bytes([0, 0, 0, 7, 0, 0, 0, 3]) + b"Ada"),
    ]
    write(spark, scratch, "contact_log", rows)
    found = erase_deleted_customers(spark, scratch, f"{scratch}/out").collect()
    assert [(row.customer, row.country_records, row.contact_records, row.binary_records) for row in found] == [("Ada", 2, 1, 1)]
    kept = {(row.topic, row.partition, row.offset) for row in read_table(spark, f"{scratch}/out", "contact_log").collect()}
    assert {row[:3] for row in rows} - kept == {(country, 0, 0), (country, 0, 1), (contacts, 0, 0), (binary, 0, 0)}

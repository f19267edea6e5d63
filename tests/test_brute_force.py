"""Queries without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import struct

import pyarrow.parquet as pq

from keyline.plans import contacts, offsets, scores

from test_murmur_reference import murmur2_py


def _rows(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(r)
    return out


def _dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_topics_scan_and_print(spark, sf001):
    rows = _rows(sf001, "contact_log")
    want = {(r["topic"], r["partition"], r["offset"]): (_dec(r["key"]), _dec(r["value"])) for r in rows
            if r["topic"] in ("customer-country", "customer-contacts")}
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in contacts.topics_scan(spark, sf001).collect()}
    assert got == want
    by_list = contacts.topics_scan(spark, sf001, topics=["customer-binary"]).count()
    assert by_list == sum(1 for r in rows if r["topic"] == "customer-binary")
    lines = {(r.partition, r.offset): r.line for r in contacts.print_records(spark, sf001).collect()}
    for r in rows:
        if r["topic"] == "customer-country":
            k, v = _dec(r["key"]), _dec(r["value"])
            expect = (f"topic = customer-country, partition = {r['partition']}, offset = {r['offset']}, "
                      f"customer = {'null' if k is None else k}, country = {'null' if v is None else v}")
            assert lines[(r["partition"], r["offset"])] == expect


def test_key_routing(spark, sf001):
    rows = _rows(sf001, "contact_log")
    keys = {bytes(r["key"]) for r in rows if r["key"] is not None}
    got = {r.key: (r.hash, r.partition) for r in contacts.route_by_key(spark, sf001).collect()}
    want = {}
    for k in keys:
        h = murmur2_py(k)
        want[_dec(k)] = (h, (h & 0x7FFFFFFF) % 3)
    assert got == want
    hot = {(r.partition, r.offset): (r.target, r.status) for r in contacts.route_hot_key(spark, sf001).collect()}
    for r in rows:
        if r["topic"] != "customer-country":
            continue
        k = r["key"]
        if k is None:
            expect = (None, "rejected")
        elif bytes(k) == b"Banana":
            expect = (3, "ok")
        else:
            h = murmur2_py(bytes(k))
            a = h if h == -(2**31) else abs(h)
            expect = (int(math.fmod(a, 3)), "ok")
        assert hot[(r["partition"], r["offset"])] == expect


def test_publish_numbers_each_target_partition(spark, sf001):
    rows = [r for r in _rows(sf001, "contact_log") if r["topic"] == "customer-country" and r["key"] is not None]
    rows.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    next_off = {}
    want = {}
    for r in rows:
        p = (murmur2_py(bytes(r["key"])) & 0x7FFFFFFF) % 3
        o = next_off.get(p, 0)
        next_off[p] = o + 1
        want[(r["partition"], r["offset"])] = (p, o, bytes(r["key"]), None if r["value"] is None else bytes(r["value"]))
    got = {
        (r.source_partition, r.source_offset): (r.partition, r.offset, bytes(r.key), None if r.value is None else bytes(r.value))
        for r in contacts.publish_records(spark, sf001).collect()
    }
    assert got == want


def test_binary_decoding(spark, sf001):
    want = {}
    for r in _rows(sf001, "contact_log"):
        if r["topic"] != "customer-binary":
            continue
        v = r["value"]
        res = (None, None, "rejected")
        if v is not None and len(v) >= 8:
            i, n = struct.unpack(">ii", bytes(v[:8]))
            if n == -1:
                res = (i, None, "ok")
            elif n >= 0 and len(v) - 8 >= n:
                res = (i, bytes(v[8:8 + n]).decode("utf-8", "replace"), "ok")
        want[(r["partition"], r["offset"])] = res
    got = {(r.partition, r.offset): (r.id, r.name, r.status) for r in contacts.contact_binary_read(spark, sf001).collect()}
    assert got == want


def test_p99_approx_within_allowed_rank_error(spark, sf001):
    exact = {(r.window_start, r.product_id): r.n for r in scores.score_p99_hourly(spark, sf001).collect()}
    rows = _rows(sf001, "score_events")
    groups = {}
    for r in rows:
        if r["score"] is None:
            continue
        ts = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        h = ts.replace(minute=0, second=0, microsecond=0)
        groups.setdefault((h, r["product_id"]), []).append(r["score"])
    approx = scores.score_p99_hourly_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        vals = sorted(groups[(r.window_start, r.product_id)])
        n = len(vals)
        assert r.n == n
        target = -(-99 * n // 100)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.p99]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_partition_scan_defaults_to_two_smallest(spark, sf001):
    rows = _rows(sf001, "score_events")
    parts = sorted({r["partition"] for r in rows})[:2]
    got = offsets.partition_scan(spark, sf001)
    assert got.count() == sum(1 for r in rows if r["partition"] in parts)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(partition" in plan


def test_log_decode_replaces_like_a_standard_decoder(spark, sf001, odd):
    from keyline.plans import posts

    for folder in (sf001, odd):
        want = {(r["partition"], r["offset"]): (_dec(r["key"]), _dec(r["value"])) for r in _rows(folder, "post_log")}
        got = {(r.partition, r.offset): (r.key, r.value) for r in posts.log_decode(spark, folder).collect()}
        assert got == want


def test_decoder_on_malformed_sequences(spark):
    from keyline.functions.text import utf8

    # Made-up byte strings: truncated, overlong, surrogate and stray bytes.
    samples = [b"ok", b"\xff", b"a\xc3", b"\xe2\x82", b"\xe2\x82\xac", b"\xc0\xaf", b"\xed\xa0\x80x", b"\xf0\x9f\x98", b"\x80\x80a", b""]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r.s for r in df.select(utf8("b").alias("s")).collect()]
    assert got == [s.decode("utf-8", "replace") for s in samples]

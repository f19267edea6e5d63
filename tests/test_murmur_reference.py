"""The partitioner hash written plainly in Python, checked against the column expression."""

from __future__ import annotations

import random

from keyline.functions.murmur import murmur2


def murmur2_py(data: bytes) -> int:
    m = 0x5BD1E995
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    nblocks = len(data) // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    tail, rest = nblocks * 4, len(data) % 4
    if rest >= 3:
        h ^= data[tail + 2] << 16
    if rest >= 2:
        h ^= data[tail + 1] << 8
    if rest >= 1:
        h ^= data[tail]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - 2**32 if h >= 2**31 else h


def test_expression_equals_plain_hash(spark):
    rnd = random.Random(7)
    keys = [bytes(rnd.randrange(256) for _ in range(rnd.randrange(0, 41))) for _ in range(400)] + [b"", b"a", None]
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    for r in df.select("k", murmur2("k").alias("h")).collect():
        assert r.h == (None if r.k is None else murmur2_py(bytes(r.k)))

"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A text is lower-cased (A-Z), cut into words between ASCII white space and into
shingles of consecutive words, repeats included; a text of fewer words is one
shingle.  A bit of its 64-bit fingerprint is set if it is set in over half of the
shingles' hashes.  Texts without words have fingerprint zero.

Fingerprints that differ in few bits are found by multi-index hashing: of two such
fingerprints at least one segment differs in very few bits, so each fingerprint
looks up the small Hamming ball around each of its segments in a table of that
segment, and the whole distance of every match is verified.  Each distinct
fingerprint is looked up once, however many texts share it.

Null texts count as empty.  Rows with a null id take part and get the id of their
group; a group without any id has null.  Repeated rows change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.arrow_text import LOWER, NOT_SPACE, flat, slices, word_spans
from keyline.llm.components import connected_components
from keyline.session import job_folder

#: Words of a shingle, seed of its hash, and the most bits in which linked fingerprints differ.
SHINGLE, SEED, DISTANCE = 3, 42, 2
#: Parts of a fingerprint with a table each.
SEGMENTS = 2


def fingerprints(column: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """64-bit fingerprints of one slice of texts."""
    data, offsets = flat(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    counts, made = np.diff(first), np.zeros(len(column), np.uint64)
    if not len(starts):
        return made
    # Words move together with one space after each, so that a shingle is one stretch of bytes.
    sizes = ends - starts
    closes = np.cumsum(sizes + 1) - 1
    packed = np.full(closes[-1] + 1, 32, np.uint8)
    packed[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = LOWER[data[NOT_SPACE[data]]]
    opens, text = (closes - sizes).tolist(), packed.tobytes()

    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    full = np.flatnonzero(counts)
    begins = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], shingles)
    stops = closes[np.minimum(at + shingle, np.repeat(first[1:], shingles)) - 1].tolist()
    hashes = np.array([xxh64_intdigest(text[opens[i] : stop], SEED) for i, stop in zip(at.tolist(), stops, strict=True)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    votes = np.add.reduceat(bits, begins[full], axis=0, dtype=np.int32)
    made[full] = np.packbits(2 * votes > shingles[full, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return made


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per document: ``doc_id`` and ``fingerprint`` (the 64 bits as a signed number)."""
    picked = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made = pa.array(fingerprints(batch.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), made], ["doc_id", "fingerprint"])

    return picked.mapInArrow(hashed, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_pairs(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints in ``prints`` that differ in 1 to ``distance`` bits.

    Two such fingerprints differ in at most ``distance // segments`` bits in one of
    the first segments, or in fewer in one of the others; each segment is looked up
    with just the radius that this leaves it.
    """
    radius, spare = divmod(distance, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    pairs = []
    for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        reach = radius if i <= spare else radius - 1
        if reach < 0:
            continue
        masks = [sum(1 << bit for bit in chosen) for size in range(reach + 1) for chosen in combinations(range(high - low), size)]
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
        table = prints.select(F.col("fingerprint").alias("b"), segment.alias("segment"))
        ball = F.explode(F.array(*map(F.lit, masks)).cast("array<bigint>"))
        probes = prints.select(F.col("fingerprint").alias("a"), segment.alias("own"), ball.alias("mask"))
        probes = probes.select("a", F.col("own").bitwiseXOR(F.col("mask")).alias("segment"))
        met = probes.join(table, "segment").where("a < b")
        pairs.append(met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b"))
    found = pairs[0]
    for more in pairs[1:]:
        found = found.union(more)
    return found.distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    distance: int = DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links."""
    prints = fingerprint_documents(docs, id_column, text_column, shingle)
    folder = job_folder(docs.sparkSession, "fingerprints")
    prints.write.parquet(folder)
    prints = docs.sparkSession.read.parquet(folder)
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    linked = connected_components(close_pairs(owners.select("fingerprint"), distance, segments))
    linked = linked.select(F.col("node").alias("fingerprint"), "component")
    grouped = owners.join(linked, "fingerprint", "left").select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = grouped.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    distance: int = DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest id of their group.

    Of rows that share that id one stays, the one whose text hashes lowest.  Rows
    without an id cannot be told apart by it and stay.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle, distance, segments)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    kept = docs.join(chosen, docs[id_column] == chosen["__kept"], "left_semi")
    ordered = Window.partitionBy(id_column).orderBy(F.xxhash64(text_column))
    kept = kept.withColumn("__row", F.row_number().over(ordered)).where("__row = 1").drop("__row")
    return kept.unionByName(docs.where(docs[id_column].isNull()))

"""Find and remove benchmark passages in training documents.

Texts are lower-cased (A-Z) and cut into words of letters and digits.  Every run
of ten words of a benchmark item is a window; a shorter item is one window.  The
windows' hashes are broadcast as a set, each task scans the word windows of its
documents against it, and hits are verified by comparing the words themselves.

A benchmark too large to broadcast is joined by shuffling windows instead, with
the same result.  Null and empty texts have no words and no hits.  Items with
equal ids count once.  Items without an id are searched too, but add nothing to the
lists of ids.  Repeated document rows get equal results, and other
columns play no part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.arrow_text import LETTERS_DIGITS, LOWER, PrefixHashes, flat, per_text, slices, word_spans

#: Words of a window.
WINDOW = 10
#: Largest benchmark, in bytes of text, whose windows are broadcast.
BROADCAST_BYTES = 8 << 20

_FOUND = "n_words long, n_hit long, items array<string>"
_FIELDS = [pa.field("n_words", pa.int64()), pa.field("n_hit", pa.int64()), pa.field("items", pa.list_(pa.string()))]


class Words:
    """The words of one slice of texts."""

    def __init__(self, column: pa.Array):
        data, offsets = flat(column)
        self.data = LOWER[data]
        self.starts, self.ends, self.first = word_spans(self.data, offsets, LETTERS_DIGITS)
        self.counts = np.diff(self.first)

    def window(self, at: int, length: int) -> bytes:
        """Words of a window, joined by spaces."""
        spans = zip(self.starts[at : at + length].tolist(), self.ends[at : at + length].tolist(), strict=True)
        return b" ".join(self.data[a:b].tobytes() for a, b in spans)

    def hashes(self) -> PrefixHashes:
        return PrefixHashes(PrefixHashes.of_bytes(self.data)(self.starts, self.ends))

    def whole(self, length: int) -> np.ndarray:
        """First words of all windows that don't cross texts."""
        last = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(length, length + len(last)) <= last)


class WindowSet:
    """Benchmark windows by hash, for scanning words."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        self.items: dict[tuple[int, bytes], list[str | None]] = defaultdict(list)
        words = Words(pa.array([text for _, text in items], pa.string()))
        hashes, keys = words.hashes(), defaultdict(set)
        for (name, _), begin, end in zip(items, words.first, words.first[1:], strict=False):
            size = min(length, end - begin)
            for at in range(begin, end - size + 1) if size else ():
                key = size, words.window(at, size)
                if name not in self.items[key]:
                    self.items[key].append(name)
                keys[int(size)].add(int(hashes.raw(np.array([at]), np.array([at + size]))[0]))
        self.keys = {size: np.array(sorted(found), np.uint64) for size, found in keys.items()}

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str | None]]]:
        """First word, number of words and items of every window that the benchmark has too."""
        hashes = words.hashes()
        for size, keys in self.keys.items():
            known = np.zeros(1 << 22, bool)
            known[keys >> np.uint64(42)] = True
            windows, at = hashes.windows(size), words.whole(size)
            at = at[known[windows[at] >> np.uint64(42)]]
            for place in at[np.isin(windows[at], keys)].tolist():
                if items := self.items.get((size, words.window(place, size))):
                    yield place, size, items


def _summary(words: Words, hits: Iterator[tuple[int, int, list[str | None]]]) -> list[pa.Array]:
    """Numbers of words and of hit words, and the items, of each text."""
    covered, items = np.zeros(len(words.starts), bool), [set() for _ in words.counts]
    for at, size, names in hits:
        covered[at : at + size] = True
        items[np.searchsorted(words.first, at, side="right") - 1].update(names)
    columns = words.counts, per_text(covered, words.first), [sorted(names - {None}) for names in items]
    return [pa.array(values, field.type) for values, field in zip(columns, _FIELDS, strict=True)]


def _searched(docs: DataFrame, benchmark: DataFrame, text: str, length: int, most: int, finish: Callable, schema) -> DataFrame:
    """Apply ``finish(batch, found)`` to slices of ``docs`` with the three found columns of each text."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
    items = items.toDF("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text") + F.coalesce(F.length("item_id"), F.lit(0)))).first()[0] or 0
    if size <= most:
        windows = spark.sparkContext.broadcast(WindowSet([tuple(row) for row in items.collect()], length))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                words = Words(batch.column(text))
                yield from finish(batch, _summary(words, windows.value.hits(words)))

        return docs.mapInArrow(scan, schema)

    # Too large: windows of both sides meet in a join, found ones return to their text by its digest.
    def windows_of(frame: DataFrame, key: str, sizes: list[int] | None) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words, names = Words(batch.column("text")), batch.column(key).to_pylist()
                for i, (begin, count) in enumerate(zip(words.first.tolist(), words.counts.tolist(), strict=False)):
                    for n in sizes or [min(length, count)] if count else ():
                        at = range(count - n + 1)
                        cells = [names[i]] * len(at), list(at), [n] * len(at), [words.window(begin + j, n) for j in at]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cells, kinds, strict=True)], [key, "at", "size", "words"])

        kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary()]
        return frame.select(key, "text").mapInArrow(cut, f"{key} string, at long, size long, words binary")

    own = windows_of(items, "item_id", None).groupBy("size", "words").agg(F.collect_set("item_id").alias("items"))
    sizes = [row[0] for row in own.select("size").distinct().collect()]  # at most ``length`` numbers
    keyed = docs.withColumn("__digest", F.sha2(F.coalesce(docs[text], F.lit("")), 256))
    texts = keyed.select(F.col("__digest").alias("digest"), F.col(text).alias("text")).dropDuplicates(["digest"])
    met = windows_of(texts, "digest", sizes or [length]).join(own, ["size", "words"])
    found = met.groupBy(F.col("digest").alias("__digest")).agg(F.collect_list(F.struct("at", "size", "items")).alias("__hits"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = Words(batch.column(text))
            begins = zip(words.first.tolist(), batch.column("__hits").to_pylist(), strict=False)
            hits = ((begin + hit["at"], hit["size"], hit["items"]) for begin, row in begins for hit in row or ())
            yield from finish(batch.drop_columns(["__digest", "__hits"]), _summary(words, hits))

    return keyed.join(found, "__digest", "left").mapInArrow(gather, schema)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = WINDOW, most: int = BROADCAST_BYTES
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside benchmark windows), ``items`` (sorted ids)."""
    picked = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def report(batch: pa.RecordBatch, found: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], schema=pa.schema([batch.schema.field("doc_id"), *_FIELDS]))

    schema = f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, {_FOUND}"
    return _searched(picked, benchmark, "text", length, most, report, schema)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", length: int = WINDOW, most: int = BROADCAST_BYTES
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark window."""

    def keep(batch: pa.RecordBatch, found: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        yield batch.filter(pa.array(found[1].to_numpy() == 0))

    return _searched(docs, benchmark, text_column, length, most, keep, docs.schema)


"""Remove passages that an earlier document has too.

Texts are UTF-8 bytes.  A byte goes if some 50-byte string over it also starts in a
document with a smaller id.  Strings are judged on the input, and never cross
documents.

1. Texts are grouped by ranges of ids, so that a passage of an earlier group is one
   of an earlier document.
2. Of every 50-byte window the 20-byte string that hashes lowest is its anchor, so
   equal windows have equal anchors wherever they stand.  Windows that share an
   anchor follow each other; the bytes under such a run are its context.
3. The anchors and contexts of each group meet by hash, every context once, in buckets
   by anchor.  A context that an earlier group or document has as well is removed whole.
4. Contexts that share their anchor and the bytes on one side of it may agree in part.  Their bytes meet, and a suffix
   sort of their windows finds the equal ones and the smallest id of each.  Where an
   anchor has very many different contexts, each window goes to a bucket of its own
   hash instead, so they are no task of their own.

What is shuffled is the texts once, fourteen bytes for each context, and the bytes of
contexts that agree in part, however many groups and buckets there are.

Null texts count as empty.  Rows with a null id keep their text and are no source
for others.  Rows that share an id count as one document: they remove nothing from
each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.llm.arrow_text import PrefixHashes, flat, mix, per_text, slices
from keyline.llm.suffix_sort import SuffixSorter

#: Bytes of a repeated string, and of the anchor in it.
LENGTH, ANCHOR = 50, 20
#: Different contexts of one anchor that are sorted in one task.
MOST_CONTEXTS = 50_000

#: Groups of texts, and buckets of sorted contexts, for each shuffle partition: one at a time is in memory.
SHARE = 4

_HIGH = np.uint64(0xFFFFFFFF00000000)
_ASK = "id_range int, bucket int, anchors binary, contexts binary, several binary"
_ANSWER = "id_range int, bucket int, states binary"
_PART = "bucket int, id_range int, id long, print int, start int, stop int, anchor int, bytes binary"
_SPAN = "id_range int, id long, print int, start int, stop int"
_MEASURES = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
_SCHEMA = T.StructType([T.StructField(name, T.BinaryType() if name == "kept_bytes" else T.LongType()) for name in _MEASURES])
_ADDED = ["id", "print", "id_range", *_MEASURES]

#: What a group is told of a context: nobody else needs it, an earlier group has it, others have it in part, very many have.
_OWN, _WHOLE, _PARTLY, _CROWDED = range(4)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Whether each entry of sorted keys differs from the one before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


class Runs:
    """Runs of windows with the same anchor, in all texts of a slice."""

    def __init__(self, column: pa.Array, length: int, anchor: int):
        self.data, self.offsets = flat(column)
        hashes = PrefixHashes.of_bytes(self.data)
        keys = mix(hashes.windows(anchor))
        # The lowest key over all anchors of each window, the first of equal ones.
        lowest = (keys & _HIGH) | np.arange(len(keys), dtype=np.uint64)
        reach, span = length - anchor + 1, 1
        while span < reach:
            step = min(span, reach - span)
            lowest = np.minimum(lowest[: max(0, len(lowest) - step)], lowest[step:])
            span += step
        sizes = np.diff(self.offsets)
        counts = np.maximum(sizes - length + 1, 0)
        ends = np.cumsum(counts)
        starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[:-1] - (ends - counts), counts)
        at = (lowest[starts] & ~_HIGH).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else at
        #: First and last window and anchor position of each run, and the text it is in.
        self.first, self.at = starts[new], at[new]
        self.last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts
        self.text = np.searchsorted(ends, new, side="right")
        self.anchors = keys[self.at]
        self.contexts = hashes(self.first, self.last + length)
        # A window reaches at least half of its other bytes to one side of the anchor. Short hashes of both
        # stretches, of 7 and 8 bits, tell most contexts apart that share no window.
        half = (length - anchor + 1) // 2
        before = hashes(np.maximum(self.at - half, 0), self.at + anchor) >> np.uint64(57)
        after = hashes(self.at, np.minimum(self.at + anchor + half, len(self.data))) >> np.uint64(56)
        self.sides = (before << np.uint64(9) | after << np.uint64(1)).astype(np.uint16)


class Kinds:
    """The different contexts of a group of texts, by bucket and hash, and which of them each run has."""

    def __init__(self, slices_: list[tuple[pa.RecordBatch, Runs]], buckets: int):
        def joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
            return np.concatenate([np.zeros(0, kind), *arrays])

        contexts = joined([runs.contexts for _, runs in slices_], np.uint64)
        anchors = joined([runs.anchors for _, runs in slices_], np.uint64)
        self.ids = joined([batch.column("id").to_numpy()[runs.text] for batch, runs in slices_], np.int64)
        order = np.argsort(contexts, kind="stable")
        new = _heads(contexts[order])
        heads = np.flatnonzero(new)
        bucket = (anchors[order[heads]] % np.uint64(buckets)).astype(np.int32)
        moved = np.argsort(bucket, kind="stable")
        self.bucket, kept = bucket[moved], order[heads][moved]
        self.anchors, self.contexts = anchors[kept], contexts[kept]
        self.sides = joined([runs.sides for _, runs in slices_], np.uint16)[kept]
        rank = np.empty(len(heads), np.int64)
        rank[moved] = np.arange(len(heads))
        #: The kind of each run, and the smallest and largest id that has a kind.
        self.of_run = np.empty(len(order), np.int64)
        self.of_run[order] = rank[np.cumsum(new) - 1]
        self.least, self.most = (f.reduceat(self.ids[order], heads)[moved] if len(heads) else self.ids for f in (np.minimum, np.maximum))

    def several(self) -> np.ndarray:
        """Whether more than one document of the group has the anchor of each kind."""
        order = np.argsort(self.anchors, kind="stable")
        new = _heads(self.anchors[order])
        heads, found = np.flatnonzero(new), np.zeros(len(order), bool)
        if len(heads):
            found[order] = (np.minimum.reduceat(self.least[order], heads) < np.maximum.reduceat(self.most[order], heads))[np.cumsum(new) - 1]
        return found


def _runs(table: pa.Table, text: str, length: int, anchor: int) -> list[tuple[pa.RecordBatch, Runs]]:
    return [(batch, Runs(batch.column(text), length, anchor)) for batch in slices(table.to_batches(), text)]


def _ask(length: int, anchor: int, buckets: int, text: str):
    """Pack the anchors and contexts of a group of texts by bucket."""

    def ask(table: pa.Table) -> pa.Table:
        kinds = Kinds(_runs(table, text, length, anchor), buckets)
        cuts = np.flatnonzero(_heads(kinds.bucket))
        cells = (kinds.anchors >> np.uint64(32)).astype(np.uint32), kinds.contexts, kinds.sides | kinds.several()
        packed = [pa.array([part.tobytes() for part in np.split(cell, cuts[1:])][: len(cuts)], pa.binary()) for cell in cells]
        group = pa.array(np.full(len(cuts), table["id_range"][0].as_py(), np.int32))
        return pa.table([group, pa.array(kinds.bucket[cuts]), *packed], names=_names(_ASK))

    return ask


def _answer(most: int):
    """Tell each group which of its contexts in a bucket others have: whole, in part, or in part and with very many others."""

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("id_range")

        def join(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        anchors, contexts, marks = join("anchors", np.uint32), join("contexts", np.uint64), join("several", np.uint16)
        sizes = pc.binary_length(table["several"]).to_numpy() // marks.itemsize
        groups = np.repeat(table["id_range"].to_numpy(), sizes)
        order = np.lexsort((contexts, anchors))  # keeps the order of groups
        anchors, contexts, marks, groups = anchors[order], contexts[order], marks[order], groups[order]
        shared, kind = _heads(anchors), _heads(anchors, contexts)
        kinds = np.add.reduceat(kind.astype(np.int64), np.flatnonzero(shared))[np.cumsum(shared) - 1]
        partly = np.zeros(len(order), bool)
        for side in (marks >> 9, marks >> 1 & 0xFF):
            # Of the contexts with the same anchor, those that agree on this side of it too.
            near = np.flatnonzero(kinds > 1)
            near = near[np.lexsort((contexts[near], side[near], anchors[near]))]
            if not len(near):
                break
            new = _heads(anchors[near], side[near])
            heads, member, group = np.flatnonzero(new), np.cumsum(new) - 1, groups[near]
            differ = np.add.reduceat((new | _heads(contexts[near])).astype(np.int64), heads) > 1
            others = (np.minimum.reduceat(group, heads) < np.maximum.reduceat(group, heads)) | np.logical_or.reduceat(marks[near] & 1, heads)
            partly[near] |= (differ & others)[member]
        states = np.empty(len(order), np.uint8)
        states[order] = np.where(~kind, _WHOLE, np.where(partly, np.where(kinds > most, _CROWDED, _PARTLY), _OWN))
        told = [part.tobytes() for part in np.split(states, np.cumsum(sizes)[:-1])]
        return pa.table([table["id_range"], table["bucket"], pa.array(told, pa.binary())], names=_names(_ANSWER))

    return answer


def _spans(gone: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the removed stretches; none crosses texts."""
    gone = np.concatenate(([False], gone, [False]))
    borders = offsets[:-1][np.diff(offsets) > 0]
    opens, closes = gone[1:] & ~gone[:-1], gone[:-1] & ~gone[1:]
    opens[borders] |= gone[1:][borders]
    closes[borders] |= gone[:-1][borders]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def _covered(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each byte lies in one of the stretches."""
    depth = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def _parts(length: int, anchor: int, buckets: int, text: str):
    """Where a group's texts have whole contexts of earlier ones, and the bytes of contexts that others have in part."""

    def part(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = _runs(table, text, length, anchor)
        kinds = Kinds(found, buckets)
        told = np.frombuffer(b"".join(answers.sort_by("bucket")["states"].to_pylist()), np.uint8)
        if len(told) != len(kinds.contexts):
            raise ValueError("the documents changed while they were read")
        states = told[kinds.of_run]
        states = np.where(kinds.ids > kinds.least[kinds.of_run], _WHOLE, states)
        number, done, fine = table["id_range"][0].as_py(), 0, np.uint64(buckets * SHARE)
        made = []

        def add(batch: pa.RecordBatch, texts: np.ndarray, bucket: np.ndarray, start: np.ndarray, stop, at, data) -> None:
            names, none = pa.array(texts), pa.nulls(len(texts), pa.int32())
            places = [pa.array(bucket.astype(np.int32)), pa.array(np.full(len(texts), number, np.int32)), batch.column("id").take(names), batch.column("print").take(names)]
            rest = [none if cell is None else pa.array(cell.astype(np.int32)) for cell in (start, stop, at)]
            made.append(pa.table([*places, *rest, pa.nulls(len(texts), pa.binary()) if data is None else pa.array(data, pa.binary())], names=_names(_PART)))

        for batch, runs in found:
            state, done = states[done : done + len(runs.first)], done + len(runs.first)
            whole = np.flatnonzero(state == _WHOLE)
            begins, ends = runs.first[whole], runs.last[whole] + length
            own = np.flatnonzero(state == _PARTLY)
            first, last = runs.first[own], runs.last[own] + length
            data = [runs.data[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            add(batch, runs.text[own], runs.anchors[own] % fine, first - runs.offsets[runs.text[own]], None, runs.at[own] - first, data)
            if len(own := np.flatnonzero(state == _CROWDED)):
                # Each window by itself; those that an earlier text of the slice has too are settled here.
                counts = runs.last[own] - runs.first[own] + 1
                run = np.repeat(own, counts)
                start = np.arange(counts.sum()) + np.repeat(runs.first[own] - (np.cumsum(counts) - counts), counts)
                keys = PrefixHashes.of_bytes(runs.data)(start, start + length)
                names = batch.column("id").to_numpy()[runs.text[run]]
                order = np.lexsort((names, keys))
                new = _heads(keys[order])
                late = np.zeros(len(order), bool)
                late[order] = names[order] > names[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                begins, ends = np.append(begins, start[late]), np.append(ends, start[late] + length)
                run, start, keys = run[~late], start[~late], keys[~late]
                data = [runs.data[a : a + length].tobytes() for a in start.tolist()]
                add(batch, runs.text[run], keys % fine, start - runs.offsets[runs.text[run]], None, runs.at[run] - start, data)
            start, stop = _spans(_covered(len(runs.data), begins, ends), runs.offsets)
            texts = np.searchsorted(runs.offsets, start, side="right") - 1
            add(batch, texts, np.full(len(texts), number % int(fine)), start - runs.offsets[texts], stop - runs.offsets[texts], None, None)
        return pa.concat_tables(made)

    return part


def _sorted_windows(length: int, anchor: int):
    """Find the windows that contexts share, by a suffix sort of each anchor's windows; known spans pass."""

    def find(table: pa.Table) -> pa.Table:
        known = pc.is_null(table["bytes"])
        passed = table.filter(known).select(_names(_SPAN))
        table = table.filter(pc.invert(known)).combine_chunks()
        if not table.num_rows:
            return passed
        data, offsets = flat(table["bytes"].chunk(0))
        ids, at = table["id"].to_numpy(), table["anchor"].to_numpy().astype(np.int64)
        sorter = SuffixSorter(data, length)
        counts = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(ids)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        anchors = sorter.hashes(offsets[:-1] + at, offsets[:-1] + at + anchor)
        # Equal windows have their anchor at the same distance.
        groups = mix(anchors[owner] + (at[owner] - within).astype(np.uint64))
        together = np.argsort(groups, kind="stable")
        starts = (offsets[:-1][owner] + within)[together]
        order, equal = sorter.repeats(starts, groups[together])
        order = together[order]
        least = np.minimum.reduceat(ids[owner[order]], np.flatnonzero(~equal))[np.cumsum(~equal) - 1]
        covered = np.zeros(len(owner), bool)
        covered[order] = ids[owner[order]] > least
        places = np.flatnonzero(covered)
        new = np.flatnonzero(_heads(places - np.arange(len(places)), owner[places]))
        first, last = places[new], places[np.append(new[1:], len(places)) - 1] if len(places) else places
        begin = table["start"].to_numpy()[owner[first]]
        spans = begin + within[first], begin + within[last] + length
        names = [table[name].take(pa.array(owner[first])) for name in ("id_range", "id", "print")]
        return pa.concat_tables([passed, pa.table([*names, *(pa.array(s.astype(np.int32)) for s in spans)], names=_names(_SPAN))])

    return find


def _without_repeats(text: str, as_text: bool):
    """Cut the spans out of each text of a group."""

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        # A text is known by its id and hash.
        ids = np.unique(np.concatenate([table["id"].to_numpy(), spans["id"].to_numpy()]), return_inverse=True)[1]
        keys = ids << 32 | np.concatenate([table["print"].to_numpy(), spans["print"].to_numpy()]).astype(np.uint32)
        own, theirs = keys[: table.num_rows], keys[table.num_rows :]
        order = np.argsort(theirs, kind="stable")
        begins, ends = spans["start"].to_numpy()[order], spans["stop"].to_numpy()[order]
        low, high = (np.searchsorted(theirs[order], own, side=side) for side in ("left", "right"))
        made, done = [], 0
        for batch in slices(table.to_batches(), text):
            data, offsets = flat(batch.column(text))
            first, counts = low[done : done + len(batch)], (high - low)[done : done + len(batch)]
            done += len(batch)
            span = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
            moved = np.repeat(offsets[:-1], counts)
            gone = _covered(len(data), begins[span] + moved, ends[span] + moved)
            sizes, removed = np.diff(offsets), per_text(gone, offsets)
            bounds = np.concatenate(([0], np.cumsum(sizes - removed)))
            kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[~gone])])
            rest = batch.select([name for name in batch.schema.names if name not in _ADDED])
            if as_text:
                texts = pa.array([part.decode(errors="ignore") for part in kept.to_pylist()], pa.string())
                texts = pc.if_else(pa.array(removed > 0), texts, batch.column(text))
                made.append(rest.set_column(rest.schema.get_field_index(text), text, texts))
                continue
            opens = np.bincount(np.searchsorted(offsets, _spans(gone, offsets)[0], side="right") - 1, minlength=len(sizes))
            for name, column in zip(_MEASURES, (kept, pa.array(sizes), pa.array(removed), pa.array(opens)), strict=True):
                rest = rest.append_column(name, column)
            made.append(rest)
        return pa.Table.from_batches(made)

    return cut


def _grouped(docs: DataFrame, groups: int) -> DataFrame:
    """Add ``id_range``, which rises with ``id``; groups have about as many rows each."""
    shares = [i / groups for i in range(1, groups)]
    found = docs.agg(F.percentile_approx("id", shares, max(10_000, 4 * groups))).first()[0] if shares else None
    bounds = np.unique(np.array(found or [], np.int64))

    @F.arrow_udf("int")
    def group(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False)).astype(np.int32))

    return docs.withColumn("id_range", group("id"))


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    anchor: int = ANCHOR,
    most_contexts: int = MOST_CONTEXTS,
    as_text: bool = False,
) -> DataFrame:
    """The rows of ``docs`` with columns ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    With ``as_text`` the kept bytes replace the text instead; bytes of a character that
    was cut in two go as well.  Ids must be whole numbers.  Existing columns of these
    names are replaced.  The number of buckets follows ``spark.sql.shuffle.partitions``.
    """
    buckets = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.drop(*_ADDED)
    # All steps with the texts use this one frame with all its columns, so that Spark shuffles it once.
    texts = _grouped(docs.withColumns({"id": docs[id_column].cast("long"), "print": F.hash(docs[text_column])}).where("id is not null"), SHARE * buckets)
    by_group = texts.groupBy("id_range")

    asked = by_group.applyInArrow(_ask(length, anchor, buckets, text_column), _ASK)
    answers = asked.groupBy("bucket").applyInArrow(_answer(most_contexts), _ANSWER)
    parts = by_group.cogroup(answers.groupBy("id_range")).applyInArrow(_parts(length, anchor, buckets, text_column), _PART)
    spans = parts.groupBy("bucket").applyInArrow(_sorted_windows(length, anchor), _SPAN)

    schema = docs.schema if as_text else T.StructType([*docs.schema.fields, *_SCHEMA.fields])
    cut = by_group.cogroup(spans.groupBy("id_range")).applyInArrow(_without_repeats(text_column, as_text), schema)
    unnamed = docs.where(docs[id_column].isNull())
    if not as_text:
        whole = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
        size, none = F.octet_length(whole).cast("long"), F.lit(0).cast("long")
        unnamed = unnamed.withColumns(dict(zip(_MEASURES, (whole, size, none, none), strict=True)))
    return cut.union(unnamed)

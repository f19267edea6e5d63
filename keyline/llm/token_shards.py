"""Token ids of a corpus in compressed shards with random access.

Documents are put in order of their ids, encoded, and cut into shards of a bounded
number of token ids.  Each shard is compressed by Re-Pair: frequent pairs of
neighbours are replaced by new symbols again and again, and the rules are stored
with the number of ids that each new symbol stands for, so any range of ids is decoded
without the rest.  A shard is one Parquet row: arrays are little-endian, 16 bits wide
if the symbols fit and 32 bits otherwise.

Null texts count as empty and hold the end id alone.  Documents without an id come
first.  Rows that share an id are ordered by a hash of their texts.  Other columns
play no part.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyline.llm.arrow_text import flat, per_text, slices
from keyline.llm.chunks import MOST_CHUNKS, library_tokenizer
from keyline.session import job_folder

#: Ids of a shard (one longer document makes a shard of its own), and places that a pair needs for a rule.
SHARD_IDS, LEAST_PLACES = 1 << 20, 16
#: Symbols stay within 16 bits as long as the vocabulary does.
_NARROW = 1 << 16
#: Rules are found by a hash of so many bits; tables of this size stay in the cache.
_SLOT_BITS = 18

_SHARD = "part int, number int, vocabulary int, width int, doc_ids binary, sizes binary, rounds binary, rules binary, lengths binary, symbols binary, n_ids long"


@dataclass
class RePair:
    """A sequence of symbols, and the rules that turn symbols of ``first`` and above into pairs.

    ``rounds`` has the number of rules after each round; a rule only uses symbols of
    earlier rounds.  ``lengths`` has the number of ids that each rule stands for.
    """

    first: int
    rounds: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, vocabulary: int, border: int, least: int = LEAST_PLACES) -> RePair:
        """Compress ids below ``vocabulary``; no rule holds ``border``, so it always stays a symbol.

        Ends when no pair has ``least`` places or no symbols are left.
        """
        room = _NARROW - vocabulary if vocabulary < _NARROW - 1024 else 1 << 20
        # Two symbols make the code of a pair; narrow ones take half the memory.
        single, double = (np.uint16, np.uint32) if vocabulary + room <= _NARROW else (np.uint32, np.uint64)
        symbols, rules, ends = ids.astype(single), [], []
        # Symbols keep their places until the end, each with the places of its neighbours.
        after, before = np.arange(1, len(symbols) + 2), np.arange(-1, len(symbols))
        gone = np.zeros(len(symbols), bool)
        # Places of pairs that may be frequent: a rare pair stays rare, as only pairs with new symbols gain places.
        open_places = np.arange(max(0, len(symbols) - 1))
        while len(rules) < room:
            codes = symbols[open_places].astype(double) << double(8 * symbols.itemsize) | symbols[after[open_places]]
            frequent = cls._frequent(codes, border, least)
            # Half of the free symbols at most, so that later rounds can join what this one makes.
            rule_codes = cls._compatible(frequent, (room - len(rules) + 1) // 2)
            if not len(rule_codes):
                break
            slots, stays = cls._slots(codes), np.zeros(1 << _SLOT_BITS, bool)
            stays[cls._slots(frequent)] = True
            still = np.flatnonzero(stays[slots])
            open_places, codes, slots = open_places[still], codes[still], slots[still]
            rule_slots = cls._slots(rule_codes)
            # A slot without a rule holds a code that belongs to another slot, so no pair there equals it.
            code_of, rule_of = np.zeros(1 << _SLOT_BITS, double), np.zeros(1 << _SLOT_BITS, single)
            code_of[0] = 1
            code_of[rule_slots], rule_of[rule_slots] = rule_codes, np.arange(len(rule_codes))
            matches = np.flatnonzero(code_of[slots] == codes)
            matches = matches[cls._apart(open_places[matches], codes[matches], after)]
            places = open_places[matches]
            symbols[places] = rule_of[slots[matches]] + single(vocabulary + len(rules))
            joined = after[places]
            gone[joined] = True
            after[places] = after[joined]
            before[after[places]] = places
            is_open = np.zeros(len(symbols), bool)
            for around in (open_places, places, np.maximum(before[places], 0)):
                is_open[around] = True
            is_open[joined] = False
            open_places = np.flatnonzero(is_open)
            if len(open_places) and after[open_places[-1]] >= len(symbols):
                open_places = open_places[:-1]
            rules += zip(*(side.tolist() for side in cls._halves(rule_codes)), strict=True)
            ends.append(len(rules))
        rules, lengths = np.array(rules, np.uint32).reshape(-1, 2), np.ones(vocabulary + len(rules), np.uint32)
        for begin, end in zip([0, *ends], ends, strict=False):
            lengths[vocabulary + begin : vocabulary + end] = lengths[rules[begin:end]].sum(axis=1)
        return cls(vocabulary, np.array(ends, np.uint32), rules, lengths[vocabulary:], symbols[~gone])

    @classmethod
    def _apart(cls, places: np.ndarray, codes: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Which places to replace: in a run of one symbol, pairs of it overlap, and every second one is taken."""
        lefts, rights = cls._halves(codes)
        taken, alike = np.ones(len(places), bool), np.flatnonzero(lefts == rights)
        if len(alike):
            runs = places[alike]
            fresh = np.append(True, after[runs[:-1]] != runs[1:])
            begins = np.maximum.accumulate(np.where(fresh, np.arange(len(runs)), 0))
            taken[alike] = (np.arange(len(runs)) - begins) % 2 == 0
        return taken

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        factor = 0x9E3779B1 if codes.itemsize == 4 else 0x9E3779B97F4A7C15
        return codes * codes.dtype.type(factor) >> codes.dtype.type(8 * codes.itemsize - _SLOT_BITS)

    @staticmethod
    def _halves(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Left and right symbols of pairs."""
        half = 4 * codes.itemsize
        return codes >> codes.dtype.type(half), codes & codes.dtype.type((1 << half) - 1)

    @classmethod
    def _frequent(cls, codes: np.ndarray, border: int, least: int) -> np.ndarray:
        """Pairs with ``least`` places or more and without ``border``, the most frequent first."""
        ordered = np.sort(codes)
        first = np.append(True, ordered[1:] != ordered[:-1])[: max(0, len(ordered) - least + 1)]
        starts = np.flatnonzero(first & (ordered[: len(first)] == ordered[least - 1 :]))
        found = ordered[starts]
        counts = np.searchsorted(ordered, found, side="right") - starts
        lefts, rights = cls._halves(found)
        usable = (lefts != border) & (rights != border)
        return found[usable][np.argsort(-counts[usable], kind="stable")]

    @classmethod
    def _compatible(cls, codes: np.ndarray, most: int) -> np.ndarray:
        """The first pairs of which no two can overlap or share a slot; the others' turn comes in later rounds."""
        codes = codes[: 3 * most]
        lefts, rights, taken, chosen = set(), set(), set(), []
        sides = (side.tolist() for side in (*cls._halves(codes), cls._slots(codes)))
        for i, (a, b, slot) in enumerate(zip(*sides, strict=True)):
            if len(chosen) < most and a not in rights and b not in lefts and slot not in taken:
                lefts.add(a)
                rights.add(b)
                taken.add(slot)
                chosen.append(i)
        return codes[chosen]

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate((np.ones(self.first, np.int64), self.lengths.astype(np.int64)))

    @cached_property
    def _expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all symbols in one array, and where those of each symbol begin."""
        begins = np.concatenate(([0], np.cumsum(self._sizes)[:-1]))
        ids = np.empty(int(self._sizes.sum()), np.uint32)
        ids[: self.first] = np.arange(self.first)
        for begin, end in zip([0, *self.rounds.tolist()], self.rounds.tolist(), strict=False):
            made = self._looked_up(ids, begins, self.rules[begin:end].ravel())
            start = begins[self.first + begin]
            ids[start : start + len(made)] = made
        return ids, begins

    def _looked_up(self, ids: np.ndarray, begins: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return _stretches(ids, begins[symbols], self._sizes[symbols])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Ids that symbols stand for."""
        return self._looked_up(*self._expansions, symbols)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` alone."""
        ends = np.cumsum(self._sizes[self.symbols])
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        begin = int(ends[low - 1]) if low else 0
        return self.expand(self.symbols[low:high])[start - begin : stop - begin]


#: A word, number or run of marks with at most one space before it, which no byte-level tokenizer splits further.  Every
#: version of Unicode agrees on what these characters are.
_WORD = re.compile(r" ?(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ȿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")
_LETTER, _DIGIT, _MARK, _OTHER = range(4)


def _byte_kinds() -> np.ndarray:
    """Kind of each byte of such words; apostrophes, white space and all other characters hold a byte of kind ``_OTHER``."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[0x21:0x7F] = _MARK
    kinds[0x30:0x3A] = _DIGIT
    for first, last in (b"AZ", b"az", b"\x80\xbf", b"\xc3\xc8"):  # later bytes of a letter, and the first ones of Latin letters
        kinds[first : last + 1] = _LETTER
    kinds[[0x27, 0x97, 0xB7]] = _OTHER  # the last two end the signs of multiplication and division
    return kinds


_KINDS = _byte_kinds()
#: White space beyond ASCII, as numbers of two and of three bytes.
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace()]


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabularies of byte-level tokenizers."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def _stretches(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(begins - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


#: A byte that no UTF-8 text holds stands between words, so many of which go to the library's model together.
_BORDER, _GROUP = 0xFF, 100


class WordEncoder:
    """Packed ids of chunks, as the ``tokenizers`` library gives them.

    With a plain byte-level tokenizer, single words skip the search for words and special tokens
    and go to the library's model many at a time.  Other chunks and tokenizers take the whole way.
    """

    def __init__(self, definition: str):
        self.whole = library_tokenizer(definition)
        parts, tokenizer, letters = json.loads(definition), self.whole.tokenizer, _byte_letters()
        split, vocabulary = parts.get("pre_tokenizer") or {}, tokenizer.get_vocab()
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.plain = (
            split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and not parts.get("normalizer")
            and not any(parts["model"].get(key) for key in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            and vocabulary.keys() >= set(letters)
            and "".join(vocabulary).count(letters[_BORDER]) == 1
            and not any(map(_WORD.fullmatch, self.special))
        )
        if self.plain:
            self.border = vocabulary[letters[_BORDER]]
            letters[0x0A] = letters[_BORDER]
            self.letters = np.array([ord(letter) for letter in letters], "<u2")
            self.by_word = Tokenizer(tokenizer.model)

    def _words(self, words: list[str]) -> list[bytes]:
        data = np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
        letters = self.letters[data].tobytes().decode("utf-16-le")
        # The model joins no letter with the border, so it takes a group of words as one.
        ends = [*(np.flatnonzero(data == 0x0A)[_GROUP - 1 : -1 : _GROUP] + 1).tolist(), len(letters)]
        groups = [letters[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        found = self.by_word.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(group.ids for group in found), "<u4")
        borders = (4 * np.flatnonzero(ids == self.border)).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *(border + 4 for border in borders)], borders, strict=False)]

    def __call__(self, chunks: list[str]) -> list[bytes]:
        single = [self.plain and _WORD.fullmatch(chunk) is not None for chunk in chunks]
        words = iter(self._words(list(compress(chunks, single))) if any(single) else [])
        others = iter(self.whole([chunk for chunk, is_word in zip(chunks, single, strict=True) if not is_word]))
        return [next(words) if is_word else next(others).tobytes() for is_word in single]


class WordTable:
    """Ids of whole texts from a bounded table of their words, each of which is encoded once.

    Texts are cut before each space that leads a word.  A plain byte-level tokenizer also cuts them
    around a single line feed, and between letters, digits and marks.  What holds rarer characters
    stays in one piece between the former cuts, and texts with special tokens are left whole.
    """

    def __init__(self, definition: str, most: int = MOST_CHUNKS):
        self.encode, self.most = WordEncoder(definition), most
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends, self.held = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    @staticmethod
    def _leading_spaces(data: np.ndarray, free: np.ndarray) -> np.ndarray:
        """Places of spaces before a character of the same text that is no white space."""
        spaces = np.flatnonzero(data == 0x20)
        spaces = spaces[~free[spaces + 1]]
        after = data[spaces + 1]
        leads = (after > 0x20) & (after != 0x7F)
        wide = np.flatnonzero(np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3]))
        second, third = (data.take(spaces[wide] + k, mode="clip").astype(np.int64) for k in (2, 3))
        two = after[wide].astype(np.int64) << 8 | second
        leads[wide] = ~(np.isin(two, _WIDE_SPACES) | np.isin(two << 8 | third, _WIDE_SPACES))
        return spaces[leads]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, uncut: np.ndarray) -> np.ndarray:
        """Where the words of all texts start; texts in ``uncut`` are left whole."""
        kinds, free = _KINDS[data], np.zeros(len(data) + 1, bool)  # free: the tokenizer cuts here whatever stands around
        free[offsets] = True
        spaces = self._leading_spaces(data, free)
        free[spaces] = True
        kinds[spaces] = kinds[spaces + 1]
        if self.encode.plain:
            feeds = np.flatnonzero(data[1:-1] == 0x0A) + 1
            before, after = data[feeds - 1], data[feeds + 1]
            lone = (before > 0x20) & (before < 0x7F) & ((after > 0x20) & (after < 0x7F) | (after == 0x20) & free[feeds + 1])
            free[feeds[lone]] = free[feeds[lone] + 1] = True
        cuts = free[:-1].copy()
        if self.encode.plain:
            cuts[1:] |= kinds[1:] != kinds[:-1]
        for i in uncut.tolist():
            cuts[offsets[i] + 1 : offsets[i + 1]] = free[offsets[i] + 1 : offsets[i + 1]] = False
        starts = np.flatnonzero(cuts)
        first = free[starts]
        chunk = np.cumsum(first) - 1
        odd = np.zeros(np.count_nonzero(first), bool)
        odd[chunk[kinds[starts] == _OTHER]] = True
        return starts[first | ~odd[chunk]]

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Places of words in the table, to which new ones are added."""
        if len(self.places) > self.most or self.held > 32 * self.most:
            self._clear()
        count = len(self.places)
        found = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        missing = found < 0
        new = list(compress(words, missing.tolist()))
        made = self.encode(new)
        found[missing] = np.arange(count, count + len(new))
        self.places.update(zip(new, range(count, count + len(new)), strict=True))
        self.held += sum(map(len, new))
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(made), "<u4")))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(ids) // 4 for ids in made], dtype=np.int64)))
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the number of ids of each."""
        data, offsets = flat(texts)
        whole = np.zeros(len(texts), bool)
        for token in self.encode.special:
            whole |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        starts = self._cuts(data, offsets, np.flatnonzero(whole))
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        places = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        begins = self.ends[places]
        sizes = self.ends[places + 1] - begins
        return _stretches(self.ids, begins, sizes), per_text(sizes, np.searchsorted(starts, offsets))


@lru_cache(2)
def _encoder(definition: str) -> WordTable:
    return WordTable(definition)


def write_shards(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str | None = None,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_ids: int = SHARD_IDS,
) -> str:
    """Write the ids of all documents, each closed by ``end_id``; returns the folder.  Ids of documents must be whole numbers."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shipped = spark.sparkContext.broadcast(definition)
    folder = folder or f"{job_folder(spark, 'token-shards')}/shards"
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    picked = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    ordered = picked.repartitionByRange(parts, F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"), F.xxhash64("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = _encoder(shipped.value), library_tokenizer(shipped.value).tokenizer.get_vocab_size()
        part, number = TaskContext.get().partitionId(), 0
        names, sizes, ids = [], [], []

        def shard() -> pa.RecordBatch:
            packed = RePair.compress(np.concatenate(ids), vocabulary, end_id)
            kind = "<u2" if vocabulary + len(packed.rules) <= _NARROW else "<u4"
            counts = np.concatenate(sizes)
            cells = counts.astype("<u4"), packed.rounds.astype("<u4"), packed.rules.astype(kind), packed.lengths.astype("<u4"), packed.symbols.astype(kind)
            row = part, number, vocabulary, int(kind[-1]), np.concatenate(names).astype("<i8").tobytes(), *(cell.tobytes() for cell in cells), int(counts.sum())
            kinds = [*[pa.int32()] * 4, *[pa.binary()] * 6, pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], [f.split()[0] for f in _SHARD.split(", ")])

        for batch in slices(batches, "text"):
            found, counts = encode(batch.column("text"))
            names.append(pc.fill_null(batch.column("doc_id"), _UNNAMED).to_numpy())
            sizes.append(counts + 1)
            ids.append(np.insert(found, np.cumsum(counts), end_id))
            if sum(map(len, ids)) >= shard_ids:
                yield shard()
                number += 1
                for kept in (names, sizes, ids):
                    kept.clear()
        if ids:
            yield shard()

    ordered.mapInArrow(pack, _SHARD).write.parquet(folder)
    return folder


#: Stands for a missing document id in a shard.
_UNNAMED = -(1 << 63)


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, RePair]:
    """Document ids of a shard, where the token ids of each document end, and all token ids."""
    kind = f"<u{row['width']}"
    rules, symbols = np.frombuffer(row["rules"], kind).reshape(-1, 2), np.frombuffer(row["symbols"], kind)
    packed = RePair(row["vocabulary"], np.frombuffer(row["rounds"], "<u4"), rules, np.frombuffer(row["lengths"], "<u4"), symbols)
    return np.frombuffer(row["doc_ids"], "<i8"), np.cumsum(np.frombuffer(row["sizes"], "<u4"), dtype=np.int64), packed


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and packed ``ids`` of single documents; only their part of a shard is decoded."""
    wanted = np.array(sorted(doc_ids), np.int64)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, ends, packed = _opened(row)
                places = np.flatnonzero(np.isin(names, wanted))
                found = [packed.ids(int(ends[i - 1]) if i else 0, int(ends[i])).astype("<u4").tobytes() for i in places.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(names[places]), pa.array(found, pa.binary())], ["doc_id", "ids"])

    return spark.read.parquet(folder).mapInArrow(pick, "doc_id long, ids binary")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of shards: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (packed 32-bit)."""
    shards = spark.read.parquet(folder)
    # Ids before each partition, then before each shard of it: neither ranking holds more than shards.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("within")).join(parts, "part")
    starts = starts.select("part", "number", (F.col("before") + F.col("within")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, ends, packed = _opened(row)
                sizes = np.diff(ends, prepend=0)
                ids = packed.expand(packed.symbols).astype("<u4").tobytes()
                parts_ = [ids[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                cells = pa.array(names, mask=names == _UNNAMED), pa.array(row["start"] + ends - sizes), pa.array(parts_, pa.binary())
                yield pa.RecordBatch.from_arrays(list(cells), ["doc_id", "start", "ids"])

    return shards.join(starts, ["part", "number"]).mapInArrow(unpack, "doc_id long, start long, ids binary")

"""Operators that judge each text by itself, against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from conftest import ordered
from keyline.llm import byte_bpe, decontamination, licenses, repetition, token_counts, token_shards


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, name)


def repetition_of(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(n - 1 for n in lines.values()), len(covered)


def test_repetition_counts(docs, rows, empty):
    found = repetition.repetition_report(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert ordered(found.collect()) == ordered((i, *repetition_of(text)) for i, text in rows)
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert kept.count() == repetition.repetition_report(docs).where("kept").count() > 40
    assert repetition.repetition_report(empty).count() == repetition.drop_repetitive(empty).count() == 0


def kept_by_coverage(text: str) -> bool:
    """The verdict on repeated n-grams and lines, one n-gram and line at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    total = sum(map(len, words))
    for n, share in repetition.NGRAM_SHARES.items():
        seen, covered = set(), set()
        for i in range(len(words) - n + 1):
            gram = tuple(words[i : i + n])
            if gram in seen:
                covered.update(range(i, i + n))
            seen.add(gram)
        if sum(len(words[i]) for i in covered) > share * total:
            return False
    seen, again = set(), 0
    for line in text.split("\n"):
        if line in seen:
            again += sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", line)))
        seen.add(line)
    return again <= repetition.LINE_SHARE * total


def test_texts_that_only_repeated_passages_or_lines_reject(spark):
    words = [f"w{i}" for i in range(400)]
    half_lines = [" ".join(words[i : i + 2]) for i in range(0, 100, 2)]
    texts = [
        " ".join(words),
        " ".join(words + words[:130]),  # half of the words at most are in repeated windows, a quarter are said again
        " ".join(words + words[:60]),
        "\n".join(half_lines + half_lines[:40]),  # no window of three words would repeat but for the lines' order
        "\n".join(half_lines + half_lines[:44:2]),
        "\n".join(half_lines + half_lines[::2]),
    ]
    found = repetition.repetition_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {row.doc_id: (row.base_failed, row.kept) for row in found}
    assert got == {i: (got[i][0], not got[i][0] and kept_by_coverage(text)) for i, text in enumerate(texts)}
    assert got[0] == got[2] == (False, True) and got[1] == got[5] == (False, False)


def test_byte_bpe_equals_merges_and_decodes(docs, rows, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        bpe = byte_bpe.ByteBpe.from_rank_file(file.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    got = ordered((row.doc_id, np.frombuffer(row.ids, "<u4").tolist(), bytes(row.decoded)) for row in found)
    assert got == ordered((i, plain.encode_ordinary(text), text.encode()) for i, text in rows)
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_backtracking_where_the_longest_token_is_wrong():
    ranks = {bytes([c]): c for c in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"cd": 259, b"bcd": 260}
    bpe = byte_bpe.ByteBpe(ranks)
    for text in ("abcd", "abcdabcbcdcd", "bcabcd", "aabbccdd"):
        assert bpe.encode_piece(text.encode()) == [ranks[token] for token in bpe.merge(text.encode())]


def test_token_counts_come_from_the_cache(spark, docs, rows, empty, scratch):
    path, cache = tokenizer_file("word_bpe_49k.json"), os.path.join(scratch, "cache")
    tokenizer = Tokenizer.from_file(path)
    want = ordered((i, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)) for i, text in rows)
    assert ordered(token_counts.count_tokens(docs, path, cache, drops_white_space=True).collect()) == want
    before = spark.read.parquet(cache).count()
    assert before < len(rows)  # repeated contents share a row
    assert ordered(token_counts.count_tokens(docs, path, cache, drops_white_space=True).collect()) == want
    assert spark.read.parquet(cache).count() == before
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_token_shards_round_trip(spark, docs, rows, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = token_shards.read_shards(spark, token_shards.write_shards(docs, path, shard_ids=500)).orderBy("start").collect()
    start = 0
    for row in found:
        assert row.start == start
        start += len(row.ids) // 4
    assert [row.doc_id for row in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    want = ordered((i, [*tokenizer.encode(text, add_special_tokens=False).ids, 0]) for i, text in rows)
    assert ordered((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in found) == want
    assert token_shards.read_shards(spark, token_shards.write_shards(empty, path)).count() == 0


def test_re_pair_decodes_any_range():
    ids = np.random.default_rng(1).zipf(1.3, 20_000).clip(max=99).astype(np.uint32)
    packed = token_shards.RePair.compress(ids, 100, 0)
    assert len(packed.symbols) < 0.8 * len(ids)
    assert (packed.expand(packed.symbols) == ids).all()
    for start, stop in ((0, 1), (0, 20_000), (777, 1500), (19_999, 20_000)):
        assert (packed.ids(start, stop) == ids[start:stop]).all()


def test_single_documents_are_decoded_alone(spark, docs, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, wanted = Tokenizer.from_file(path), [3, 40, 41, 77]
    folder = token_shards.write_shards(docs, path, shard_ids=2000)
    found = token_shards.read_documents(spark, folder, [*wanted, 10**6]).collect()
    want = ordered((i, [*tokenizer.encode(text, add_special_tokens=False).ids, 0]) for i, text in rows if i in wanted)
    assert ordered((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in found) == want


def test_words_are_encoded_as_by_the_whole_library():
    """Chunks made up for the test: contractions, marks, numbers, controls, letters of many scripts."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, tokenizer = token_shards.WordEncoder(definition), Tokenizer.from_str(definition)
    chunks = ["", " ", "a", " it's", " Été,", " naïve", " x\ny", "\n\n z", " ½²ª", " \xad-", "a\xa0b", " \x1c", " 漢字", " 12ab!?", " <|endoftext|>", " ŉ", "  two", "\t\ta"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(chunks)]
    assert got == [tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in chunks]


def test_many_words_are_encoded_together_as_one_by_one():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng, tokenizer = random.Random(6), Tokenizer.from_str(definition)
    for count in (1, 99, 100, 101, 200, 1234):
        words = [rng.choice(["", " "]) + "".join(rng.choices("aeinrstéÿ", k=rng.choice([1, 5, 12, 300]))) for _ in range(count)]
        got = [np.frombuffer(ids, "<u4").tolist() for ids in token_shards.WordEncoder(definition)(words)]
        assert got == [tokenizer.encode(word, add_special_tokens=False).ids for word in words]


def word_table(**options) -> token_shards.WordTable:
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_shards.WordTable(file.read(), **options)


def test_words_are_encoded_once_whatever_marks_follow():
    table = word_table()
    table(pa.array(["so red, so red.\nBlue red; red7 red!\n so"]))
    assert sorted(table.places) == ["\n", " red", " so", "!", ",", ".", "7", ";", "Blue", "so"]


def test_texts_from_the_word_table_are_encoded_as_by_the_whole_library():
    """Texts made up for the test, of white space, marks, special tokens and letters of many scripts."""
    rng, tokenizer = random.Random(5), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    parts = [*"    \n\n\t\r\x1c\x7f\x85\xa0\u2003\u3000\u180e", *"aZéķė×÷ßжз漢ŉɐ²ª١19'!#“—\xad🙂\0", "'s", "'ll", "word", "  ", "\n\n", "<|", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(6000))]
    table = word_table(most=2000)
    for i in range(0, len(texts), 1000):  # the table starts anew in between
        ids, counts = table(pa.array(texts[i : i + 1000], pa.string()))
        found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts[i : i + 1000]]


def test_re_pair_shortens_runs_of_one_id():
    ids = np.concatenate([np.full(n, 7) if n % 2 else np.arange(1, n + 1) for n in range(1, 120)]).astype(np.uint32)
    packed = token_shards.RePair.compress(ids, 200, 0)
    assert (packed.expand(packed.symbols) == ids).all()
    assert [7, 7] in packed.rules.tolist()
    assert token_shards.RePair.compress(np.full(4096, 7, np.uint32), 200, 0).symbols.size < 20


def test_re_pair_leaves_rare_pairs_alone_after_the_first_round(monkeypatch):
    sizes, frequent = [], token_shards.RePair._frequent
    monkeypatch.setattr(token_shards.RePair, "_frequent", lambda codes, *options: sizes.append(len(codes)) or frequent(codes, *options))
    rng = np.random.default_rng(4)
    ids = np.concatenate([np.tile(np.arange(1, 65), 40), rng.integers(100, 5000, 40_000)]).astype(np.uint32)
    packed = token_shards.RePair.compress(ids, 5000, 0)
    assert (packed.expand(packed.symbols) == ids).all()
    assert len(sizes) > 3
    assert sum(sizes[1:]) < len(ids) / 2


def test_re_pair_joins_long_copied_passages():
    rng = np.random.default_rng(2)
    passage = rng.permutation(np.arange(1, 1001))
    ids = np.concatenate([np.append(passage, rng.integers(1, 5000, 20)) for _ in range(200)]).astype(np.uint32)
    packed = token_shards.RePair.compress(ids, 5000, 0)
    assert packed.lengths.max() >= 500
    assert (packed.expand(packed.symbols) == ids).all()


def contamination_of(texts, items):
    def split(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows: dict[tuple, set[str]] = {}
    for name, text in items:
        words = split(text or "")
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[i : i + size]), set()).update([] if name is None else [str(name)])
    for key, text in texts:
        words, hit, names = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i : i + size]))) is not None:
                    names |= found
                    hit |= set(range(i, i + size))
        yield key, len(words), len(hit), sorted(names)


@pytest.mark.parametrize("most", [decontamination.BROADCAST_BYTES, -1])
def test_contamination(spark, docs, rows, empty, texts, most):
    items = [(1, texts[40]), (2, " ".join(texts[41].split()[:4])), (3, None), (None, texts[42]), (11, texts[40].upper()), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination_report(docs, benchmark, most=most)
    want = ordered(contamination_of(rows, items))
    assert ordered(found.collect()) == want
    kept = decontamination.drop_contaminated(docs, benchmark, most=most)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not row[2] for row in want) < len(rows)
    assert decontamination.contamination_report(empty, benchmark, most=most).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0), most=most).count() == len(rows)


def test_license_phrases_and_notices(spark, docs, empty):
    samples = [
        ("Released under the MIT License. The mit-license, again", "mit", "mit", 2, 3, 6),
        ("Licensed under CC BY-NC 4.0.", "", "cc-by-nc-4.0", 0, None, None),
        ("x Licensed under the Apache License, Version 2.0.", "apache", "apache,apache-2.0", 1, 4, 4),
        ("commit license, permit license, general license", "", "", 0, None, None),
    ]
    frame = spark.createDataFrame([(i, s[0]) for i, s in enumerate(samples)], "doc_id long, text string")
    columns = "base_labels", "labels", "n_base", "first_word", "last_word"
    found = licenses.scan_licenses(frame).orderBy("doc_id").select(*columns).collect()
    assert [tuple(row) for row in found] == [s[1:] for s in samples]
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(empty).count() == 0


def licenses_of(texts: list[str]) -> list[tuple]:
    """The licence scan of all texts, by trying every template at every word."""
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in texts]
    seen = Counter(word for words in split for word in set(words))
    found = []
    for words in split:
        base, labels, score = [], set(), 0.0
        for text, label, key in [(*row, None) for row in licenses.PHRASES] + list(licenses.NOTICES):
            template = text.split()
            weight = [math.log((len(texts) + 1) / (seen[word] + 1)) + 0.01 for word in template]
            phrase = (key or text).split()
            begin = next(i for i in range(len(template)) if template[i : i + len(phrase)] == phrase)
            for start in range(-len(template), len(words)):
                if words[max(start + begin, 0) : max(start + begin + len(phrase), 0)] != phrase or start + begin < 0:
                    continue
                stand = sum(w for i, w in enumerate(weight) if 0 <= start + i < len(words) and words[start + i] == template[i])
                if stand / sum(weight) >= licenses.LEAST_SHARE:
                    labels.add(label)
                    score = max(score, 1.0 if key is None else stand / sum(weight))
                    base += [(start, label)] if key is None else []
        places = [start for start, _ in base]
        sides = (min(places), max(places)) if places else (None, None)
        listed = [",".join(sorted(names)) for names in ({label for _, label in base}, labels)]
        found.append((len(words), len(places), *sides, *listed, round(score, 9)))
    return found


def test_license_scan_against_every_template_at_every_word(spark):
    draw = random.Random(5)
    vocabulary = sorted({word for row in licenses.NOTICES for word in row[0].split()})
    texts = ["", "   ", "MIT LICENSE", "mit", "wor\u212a licensed under cc by 4 0", "by 4 0 licensed under cc by 4 0 licensed under cc"]
    for notice, _, _ in licenses.NOTICES * 12:  # made-up texts: notices with words changed, cut off at either end, between others
        words = [word if draw.random() > 0.12 else draw.choice(vocabulary) for word in notice.split()]
        words = words[draw.choice([0, 0, 1, 3]) :]
        noise = [draw.choice([*vocabulary, "tree", "\u00e9t\u00e9"]) for _ in range(draw.choice([0, 5, 40]))]
        texts.append(draw.choice([" ", ", ", "\n"]).join([*noise, *words, *noise[:3], *draw.choice([[], words])]).title())
    texts += texts[:40]
    frame = spark.createDataFrame(list(enumerate([*texts[1:], None])), "doc_id long, text string")
    found = licenses.scan_licenses(frame).orderBy("doc_id").collect()
    want = licenses_of([*texts[1:], ""])
    assert [(*row[1:-1], round(row.score, 9)) for row in found] == want
    assert len({row[5] for row in want}) > 15 and any(0 < row[-1] < 1 for row in want)

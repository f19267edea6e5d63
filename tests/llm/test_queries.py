"""The operators applied to a data folder: their digest columns stand for what the plain libraries give."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from keyline.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory) -> tuple[str, dict[int, str]]:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    items = [("b", texts[40]), ("a", texts[40]), ("c", "no such words anywhere")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: text or "" for i, text in rows}


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_bpe_digests(spark, corpus):
    folder, texts = corpus
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.ByteBpe.from_rank_file(file.read()).ranks
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {i: (len(ids := plain.encode_ordinary(text)), digest(packed(ids)), digest(text.encode())) for i, text in texts.items()}
    assert {row.doc_id: tuple(row)[1:] for row in queries.bpe_round_trip(spark, folder).collect()} == want


def test_shard_checksums(spark, corpus):
    folder, texts = corpus
    tokenizer, start, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, set()
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        want.add((i, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert set(map(tuple, queries.token_shard_round_trip(spark, folder).collect())) == want


def test_token_limit(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    limit = sorted(counts.values())[-5]
    found = queries.document_token_counts(spark, folder, limit=limit).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert set(map(tuple, found.collect())) == {(i, len(texts[i].encode()), n, n > limit) for i, n in counts.items()}


def test_benchmark_items_are_sorted_in_their_digest(spark, corpus):
    folder, texts = corpus
    found = {row.doc_id: row for row in queries.benchmark_contamination(spark, folder).collect()}
    assert len(found) == len(texts)
    assert (found[40].n_items, found[40].items_sha256, found[40].contaminated) == (2, digest(b"a,b"), True)
    assert (found[1].n_items, found[1].items_sha256, found[1].contaminated) == (0, digest(b""), False)


def test_left_lines_digest(spark, corpus):
    folder, texts = corpus
    found = {row.doc_id: tuple(row)[1:] for row in queries.common_line_removal(spark, folder).collect()}
    assert found == {i: (text.count("\n") + 1, 0, digest(text.encode())) for i, text in texts.items()}

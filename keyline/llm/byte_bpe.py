"""Byte-level BPE encoding in linear time, and decoding.

Bytes are mapped to Latin-1 characters, so that one Aho-Corasick automaton over
the vocabulary finds every token that starts at each place of a piece.  The
encoder takes the longest token that may follow the one before, and backtracks
to shorter tokens where none may.  Two tokens may be neighbours if merging their
joined bytes by rank gives the two back; these answers are remembered.  That
yields exactly the tokens of the merge procedure.

Null texts count as empty and encode to no ids.  Rows are independent: repeated
rows give repeated results, and other columns play no part.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keyline.llm.arrow_text import slices
from keyline.llm.chunks import ChunkTable

#: Pieces are encoded separately: contractions, words, numbers and symbols with a leading space, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        #: The longest token that is a proper prefix of a token, for stepping back.
        self.shorter: dict[bytes, bytes | None] = {}
        for token in ranks:
            # A token that merging never produces can only be a whole piece, not a part of one.
            if len(token) == 1 or self.merge(token) == [token]:
                self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, token))
                self.shorter[token] = None
        self.automaton.make_automaton()
        for token in self.shorter:
            self.shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.shorter), None)
        self.compatible = lru_cache(1 << 19)(lambda left, right: self.merge(left + right) == [left, right])
        self.table = ChunkTable(self._chunks)

    @classmethod
    def from_rank_file(cls, content: bytes) -> ByteBpe:
        """Read lines of a base64 token and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})

    def merge(self, piece: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest: list[bytes | None] = [None] * (len(piece) + 1)
        for end, (back, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - back] = token  # ends rise, so the last token from a start is its longest
        open_, tokens, at = [True] * (len(piece) + 1), [], 0
        token = longest[0]
        while at < len(piece):
            last = tokens[-1] if tokens else None
            while token is not None and not (open_[at + len(token)] and (last is None or self.compatible(last, token))):
                token = self.shorter[token]
            if token is not None:
                tokens.append(token)
                at += len(token)
                token = longest[at]
            elif last is None:
                raise ValueError("the vocabulary lacks a single byte of the text")
            else:  # no token may follow the last one here: shorten that one
                open_[at] = False
                at -= len(tokens.pop())
                token = self.shorter[last]
        return [self.ranks[token] for token in tokens]

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        encode = self.encode_piece
        return [
            np.array([i for piece in self.pattern.findall(chunk) for i in encode(piece.encode())], "<u4").tobytes() for chunk in chunks
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        return [b"".join(parts) for parts in self.table(texts)]

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def _shared(content: bytes) -> ByteBpe:
    """One encoder for each worker process, with its memory of chunks."""
    return ByteBpe.from_rank_file(content)


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` (packed 32-bit ids) and ``n_tokens``.

    ``rank_file`` is read here, once; tasks get its content.
    """
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    picked = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(content.value)
        for batch in slices(batches, "text"):
            ids = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), counts], ["doc_id", "ids", "n_tokens"])

    return picked.mapInArrow(encode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add to rows of ``encode_documents`` the bytes that their ids decode to, as ``decoded``."""
    with open(rank_file, "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(content.value)
        for batch in slices(batches, "ids"):
            texts = pa.array([bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")



"""Encode texts by their space-led chunks, each distinct chunk only once per worker.

Byte-level and word-level tokenizers split a text before every space that a
non-space character follows, so the ids of a text are those of its chunks in
turn.  Words repeat, so a bounded table of encoded chunks does most of the work.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_UNEVEN = re.compile(r" (?:\s|$)")
_BEFORE_WORD = re.compile(r" (?=\S)")

#: Chunks remembered by one worker; the table starts anew when it is full.
MOST_CHUNKS = 600_000


def split_chunks(text: str) -> list[str]:
    """Chunks of a text without the one space that stands before each but the first."""
    return _BEFORE_WORD.split(text) if _UNEVEN.search(text) else text.split(" ")


class ChunkTable:
    """Encodings of chunks, made by ``encode`` for many chunks at a time."""

    def __init__(self, encode: Callable[[list[str]], list], most: int = MOST_CHUNKS):
        self.encode, self.most = encode, most
        self.led: dict[str, object] = {}

    def __call__(self, texts: list[str]) -> list[list]:
        """For each text the encodings of its chunks, in order."""
        parts = [split_chunks(text) for text in texts]
        heads = [chunks[0] for chunks in parts]
        for chunks in parts:
            del chunks[0]
        if len(self.led) > self.most:
            self.led = {}
        new = list(set().union(*parts).difference(self.led)) if parts else []
        made = self.encode([f" {chunk}" for chunk in new] + heads)
        self.led.update(zip(new, made, strict=False))
        return [[head, *map(self.led.__getitem__, chunks)] for head, chunks in zip(made[len(new) :], parts, strict=True)]


class LibraryTokenizer:
    """Encodes chunks with a tokenizer of the ``tokenizers`` library, without added special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [(i, token.content) for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special]
        self.border, self.between = special[-1] if special else (None, None)

    def __call__(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of each chunk.

        The library splits texts at special tokens, so chunks joined by one are encoded in
        a single call; chunks that hold such a string themselves are encoded one by one.
        """
        if self.between is None or not chunks:
            return [self._ids(chunk) for chunk in chunks]
        own = {i: chunk for i, chunk in enumerate(chunks) if "<|" in chunk or self.between in chunk}
        joined = self.between.join("" if i in own else chunk for i, chunk in enumerate(chunks)) if own else self.between.join(chunks)
        ids = self._ids(joined)
        borders = np.flatnonzero(ids == self.border)
        found = [ids[a:b] for a, b in zip([0, *(borders + 1).tolist()], [*borders.tolist(), len(ids)], strict=True)]
        for i, chunk in own.items():
            found[i] = self._ids(chunk)
        return found

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(2)
def library_tokenizer(definition: str) -> LibraryTokenizer:
    """One tokenizer for each definition and worker process."""
    return LibraryTokenizer(definition)

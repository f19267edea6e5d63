"""Texts of Arrow batches as flat byte arrays, for vectorised work inside tasks.

A batch of texts becomes one array of UTF-8 bytes and an array of offsets, text
``i`` being ``data[offsets[i]:offsets[i + 1]]``.  Nulls count as empty texts.
Words, hashes and per-text sums are then plain numpy operations whose memory is
bounded by the slice of a batch that is worked on at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(excluded: Iterable[int]) -> np.ndarray:
    """Table telling for each byte whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Words are what stands between ASCII white space.
NOT_SPACE = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are digits, lower-case letters and everything beyond ASCII.
LETTERS_DIGITS = byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Lower-cases A-Z and leaves other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts would pass ``most`` bytes together; empty batches are left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # idle workers would keep it


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and the number of words before each text (one more entry than texts)."""
    inside = np.concatenate(([False], member[data], [False]))
    cuts = np.unique(offsets)
    begins = inside[1:] & ~inside[:-1]
    begins[cuts] |= inside[1:][cuts]
    closes = inside[:-1] & ~inside[1:]
    closes[cuts] |= inside[:-1][cuts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes), np.searchsorted(starts, offsets)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two consecutive bounds."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of any stretch of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        global _powers, _inverses
        if len(codes) >= len(_powers):
            size = max(SLICE_BYTES, len(codes)) + 2
            _powers, _inverses = (np.full(size, factor, np.uint64) for factor in (_BASE, _INVERSE))
            _powers[0] = _inverses[0] = 1
            np.cumprod(_powers, out=_powers)
            np.cumprod(_inverses, out=_inverses)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers[: len(codes)], out=self.sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> PrefixHashes:
        return cls(_CODES[data])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches; equal stretches have equal hashes wherever they stand."""
        return (self.sums[ends] - self.sums[starts]) * _inverses[starts]

    def scales(self, *starts: np.ndarray) -> list[np.ndarray]:
        """What differences of ``sums`` from each start are multiplied by, to make them hashes."""
        return [_inverses[start] for start in starts]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * _inverses[:count]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs elsewhere too, and whether it occurs earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    anywhere, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    anywhere[order[1:][same]] = True
    anywhere[order[:-1][same]] = True
    return anywhere, earlier

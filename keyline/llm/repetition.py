"""Quality rules that measure how much of a text repeats itself.

Words are what stands between ASCII white space.  Rolling hashes of word n-grams
of several lengths find the n-grams that a text has used before, and line hashes
the lines; the share of characters inside them tells templated, spun or looping
text from prose.  A text is kept if it passes the base rules (enough words, few
repeated three-word windows) and no share passes its limit.

Null and empty texts have no words and are rejected.  Each row is judged on its
own, so repeated rows get equal verdicts, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyline.llm.arrow_text import NOT_SPACE, PrefixHashes, flat, mix, per_text, repeated, slices, word_spans

#: Largest share of a text's word characters inside n-grams that occurred earlier in it, by n.
NGRAM_SHARES = {5: 0.25, 7: 0.22, 10: 0.20}
#: Largest share of a text's word characters on lines that occurred earlier in it.
LINE_SHARE = 0.30
#: Fewest words of a text, and the largest percentage of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_FIELDS = [pa.field(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
_FIELDS += [pa.field("base_failed", pa.bool_()), pa.field("kept", pa.bool_()), pa.field("line_share", pa.float64())]
_SQL = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, line_share double"


def _repeats(hashes: PrefixHashes, last: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words inside windows of ``length`` words that occur elsewhere in their text, and inside those that occur earlier."""
    count = max(0, len(last) - length + 1)
    whole = np.flatnonzero(np.arange(length, length + count) <= last[:count])
    anywhere, earlier = repeated(mix(hashes.windows(length)[whole]) ^ owner[whole])
    covered = np.zeros((2, len(last)), bool)
    for row, found in zip(covered, (anywhere, earlier), strict=True):
        for step in range(length):
            row[whole[found] + step] = True
    return covered[0], covered[1]


def measure(column: pa.Array, ngram_shares: Mapping[int, float], line_share: float) -> dict[str, np.ndarray]:
    """The measures and verdicts of one slice of texts."""
    data, offsets = flat(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    texts = np.arange(len(column))
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    counts, total = np.diff(first), per_text(chars, first)
    text_hashes = PrefixHashes.of_bytes(data)
    salt = mix(texts.astype(np.uint64) + np.uint64(1))

    owner, last = np.repeat(salt, counts), np.repeat(first[1:], counts)
    hashes = PrefixHashes(text_hashes(starts, ends))
    windows, _ = _repeats(hashes, last, owner, 3)
    failed = np.zeros(len(column), bool)
    for length, share in ngram_shares.items():
        _, again = _repeats(hashes, last, owner, length)
        failed |= per_text(chars * again, first) > share * total

    # A line ends at a line feed or with its text; only lines that have a word count.
    breaks = np.flatnonzero(data == 10)
    opens = np.union1d(breaks + 1, offsets[:-1])
    opens = opens[opens < len(data)]
    closes = np.append(opens[1:], len(data))
    closes = closes - ((data[closes - 1] == 10) if len(closes) else 0)
    words = np.searchsorted(starts, opens), np.searchsorted(starts, closes)
    real = words[1] > words[0]
    opens, closes = opens[real], closes[real]
    where = np.searchsorted(offsets, opens, side="right") - 1
    _, copied = repeated(text_hashes(opens, closes) ^ salt[where])
    before = np.concatenate(([0], np.cumsum(chars)))
    line_chars = (before[words[1]] - before[words[0]])[real]
    copied_chars = np.bincount(where, line_chars * copied, len(column))
    repeat_words = per_text(windows, first)
    base = (counts < LEAST_WORDS) | (100 * repeat_words > MOST_REPEATED * counts)
    return {
        "n_words": counts,
        "word_chars": total,
        "n_symbols": per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(where, copied, len(column)).astype(np.int64),
        "n_repeat_words": repeat_words,
        "base_failed": base,
        "kept": ~(base | failed | (copied_chars > line_share * total)),
        "line_share": copied_chars / np.maximum(total, 1),
    }


def repetition_report(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram_shares: Mapping[int, float] = NGRAM_SHARES,
    line_share: float = LINE_SHARE,
) -> DataFrame:
    """One row per document with its id, counts and verdict (``kept``)."""
    picked = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = measure(batch.column("text"), ngram_shares, line_share)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[f.name], f.type) for f in _FIELDS)],
                schema=pa.schema([batch.schema.field("doc_id"), *_FIELDS]),
            )

    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(judge, f"doc_id {kind}, {_SQL}")


def drop_repetitive(
    docs: DataFrame,
    text_column: str = "text",
    ngram_shares: Mapping[int, float] = NGRAM_SHARES,
    line_share: float = LINE_SHARE,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield batch.filter(pa.array(measure(batch.column(text_column), ngram_shares, line_share)["kept"]))

    return docs.mapInArrow(keep, docs.schema)

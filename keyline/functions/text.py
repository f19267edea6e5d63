"""Text expressions: UTF-8 decoding and the word splitter of the word-count job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore; everything
# else separates words.
WORD_PATTERN = "[A-Za-z0-9_]+"


def utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def split_words(line: Column | str) -> Column:
    """Lower-case a line and split it into words, as a line splitter with a
    non-word separator pattern does.

    Trailing empty words are dropped, a leading empty word is kept when the line
    starts with a separator and holds a word, an empty line gives one empty word
    and a separator-only line gives none.  Null stays null.
    """
    c = F.col(line) if isinstance(line, str) else line
    low = F.lower(c)
    words = F.regexp_extract_all(low, F.lit(WORD_PATTERN), 0)
    leading_sep = ~low.rlike("^[A-Za-z0-9_]")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(leading_sep & (F.size(words) > 0), F.concat(F.array(F.lit("")), words))
        .otherwise(words)
    )


def ascii_words(text: Column | str) -> Column:
    """Words of a text as written (no case change): runs of ASCII letters, digits, underscore."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def mentions(text: Column | str) -> Column:
    """The user names mentioned with '@name' in a text, in order, case kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit("@([A-Za-z0-9_]+)"), 1)

"""Repair of conversations whose turns don't alternate between user and assistant.

A repaired conversation is empty or an optional system turn followed by pairs of a user
and an assistant turn.  Turns can be kept, given the other role, deleted, or inserted
with an empty text; each edit has a cost.  The cheapest edits win, and among equally
cheap ones those whose letters (``D``, ``I``, ``K``, ``R``, one for each edit in order) come
first in ASCII order.

Both decisions are one comparison of integers.  A way of repairing the turns from some
point on is one number: its cost in the high digits, its letters in the low ones, first
letter highest, zeros after the last.  The number has the same width all through a
conversation, so the smaller of two is the cheaper way or, at equal cost, the one whose
letters come first.  The search runs over the turns from the last to the first and keeps
the least number for each thing that may have stood before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\v\f\r"
_LETTERS = " DIKR"  # a letter's place is its digit, in ASCII order; 0 pads the end
_DELETE, _INSERT, _KEEP, _REROLE = range(1, 5)
_DIGIT_BITS = 3

#: What came before a turn, and which role initials may follow it, each with what then came before.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: The one role that an inserted turn or a turn with a new role can take there.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_LEGAL_PAIRS = {"su", "ua", "au"}

REPORT = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


@dataclass(frozen=True)
class EditCosts:
    """What each edit costs; ``truncated`` is added for every turn cut off in a sentence that stays."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """First fault of each (role, text): 'blank', 'duplicate', 'truncated' or ''."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(_SPACE)
        faults.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def cheapest_edits(turns: list[tuple[str, str]], faults: list[str], costs: EditCosts) -> tuple[int, str]:
    """Least cost of a repair and the letters of its edits."""
    # Two turns at most are worth inserting at one place: what they lead to is no better for more.
    width = _DIGIT_BITS * (3 * len(turns) + 2)
    low = (1 << width) - 1
    never = (1 << 62) << width

    def edit(letter: int, cost: int, rest: int) -> int:
        # The letter takes the highest digit, and the later letters move one digit down.
        return (((rest >> width) + cost) << width) + (letter << (width - _DIGIT_BITS)) + ((rest & low) >> _DIGIT_BITS)

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(own, edit(_INSERT, costs.insert, best[_FOLLOWS[state][_NEXT_ROLE[state][0]]])) for state, own in enumerate(best)]
        return best

    best = with_inserts([0, never, never, 0])
    for (role, _), fault in zip(reversed(turns), reversed(faults), strict=True):
        initial, extra, ways = role[:1], costs.truncated if fault == "truncated" else 0, []
        for state, follows in enumerate(_FOLLOWS):
            way = edit(_DELETE, costs.delete, best[state])
            if fault not in ("blank", "duplicate"):
                if initial in follows:
                    way = min(way, edit(_KEEP, costs.keep + extra, best[follows[initial]]))
                new = _NEXT_ROLE[state][0]
                if new != initial:
                    way = min(way, edit(_REROLE, costs.rerole + extra, best[follows[new]]))
            ways.append(way)
        best = with_inserts(ways)
    letters, digits = [], best[_START] & low
    while digits:
        letters.append(_LETTERS[digits >> (width - _DIGIT_BITS)])
        digits = (digits << _DIGIT_BITS) & low
    return best[_START] >> width, "".join(letters)


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The turns that the edits leave."""
    state, left, made = _START, iter(turns), []
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(left)
        if letter == "D":
            continue
        role = role if letter == "K" else _NEXT_ROLE[state]
        made.append((role, text))
        state = _FOLLOWS[state][role[0]]
    return made


def _report(conv_id, turns: list[dict], costs: EditCosts) -> tuple:
    numbers = [row["turn"] for row in turns if row["turn"] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    said = [(row["role"], row["text"]) for row in turns]
    faults = turn_faults(said)
    illegal = sum(a[0][:1] + b[0][:1] not in _LEGAL_PAIRS for a, b in zip(said, said[1:]))
    cost, letters = cheapest_edits(said, faults, costs)
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    repaired = [{"role": role, "text": text} for role, text in apply_edits(said, letters)]
    return conv_id, gaps, *counts, illegal, cost, letters, repaired


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row for each ``conv_id`` with

    * ``gaps``: turn numbers missing between the first and the last,
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: nothing but white space;
      role and text of an earlier turn; a last character other than ``.``, ``!`` and ``?``,
    * ``illegal``: neighbours whose roles can't follow each other,
    * ``cost`` and ``audit``: what the cheapest edits cost, and their letters,
    * ``repaired``: the roles and texts that they leave.

    Blank and duplicate turns are always deleted.  Turns are taken by number, those without one
    first, and by role and text where numbers are equal.  A null role or text counts as empty;
    rows without a ``conv_id`` form one conversation.  Other columns are ignored.  A conversation
    is one row here, as it is one sample in training.
    """
    row = F.struct("turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    schema = REPORT.format(id=turns.schema["conv_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")[:8]] + ["repaired"]

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            rows = [_report(*pair, costs) for pair in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            types = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string(), said]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return whole.mapInArrow(repair, schema)

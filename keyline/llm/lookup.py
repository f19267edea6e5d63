"""Joins with a table of one row per key, when a few keys may be wanted by most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that more than one row in this many looks up are broadcast, so at most as many keys are.
HOT_SHARE = 10_000


def look_up(rows: DataFrame, table: DataFrame, key: str, uses: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row for each ``key``.

    Column ``uses`` of ``table`` tells how many rows look up the key.  Rows of hot keys are
    joined where they are; only the others are shuffled, and none of their keys makes a task
    of its own.  ``how`` is 'inner' or 'left'.  Both inputs are read more than once.
    """
    least = (table.agg(F.sum(uses)).first()[0] or 0) / HOT_SHARE
    hot = F.broadcast(table.where(F.col(uses) > least))
    others = rows.join(hot.select(key), key, "left_anti").join(table.where(F.col(uses) <= least), key, how)
    return rows.join(hot, key).unionByName(others)

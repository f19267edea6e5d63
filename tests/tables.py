"""Write small hand-made tables, under the library's declared schemas, into a folder."""

from __future__ import annotations

import datetime as dt
import os

from keyline.sources.logs import SCHEMAS

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def t(seconds: float) -> dt.datetime:
    """A UTC instant ``seconds`` after 2026-02-02 00:00."""
    return T0 + dt.timedelta(seconds=seconds)


def write(spark, folder: str, name: str, rows: list[tuple], file_name: str | None = None) -> str:
    df = spark.createDataFrame(rows, SCHEMAS[name])
    path = os.path.join(folder, file_name or f"{name}.parquet")
    df.coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path)
    return path

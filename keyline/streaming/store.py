"""Tables that a job changes together, one commit after the other.

A streaming job keeps what it has learnt, what it has published and which log positions it has
read in one store.  A commit writes new files beside the old ones, and then a manifest
that names the files that count.  The manifest is one small file that appears whole or not
at all, so readers see all changes of a commit or none, and a job that dies half-way leaves
nothing behind but files that no manifest names.  Positions are stored with the results they
led to.  A batch that is read again, after a crash or with a new checkpoint, holds no
new position and changes nothing.

There are two kinds of tables.  Keyed tables lie in buckets by the hash of their key; a commit
rewrites only the buckets with changed keys, and a lookup opens one bucket.  Outputs only grow.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.offsets import merge_ranges, offset_ranges, outside_ranges
from keyline.sources import files
from keyline.sources.logs import once_per_position

POSITIONS = "positions"


@dataclass(frozen=True)
class Keyed:
    """A table in buckets by ``key``; rows of a bucket are sorted by key and ``order``."""

    schema: str
    key: list[str]
    order: list[str] = field(default_factory=list)


_POSITIONS = Keyed("topic string, partition int, first long, last long", ["topic", "partition"], ["first"])


class TableStore:
    """The tables under ``folder``: ``keyed`` ones and ``outputs`` (name to schema).

    ``buckets`` is fixed by the store's first commit.  Give about one for every GB that the largest table will hold.
    """

    def __init__(self, spark: SparkSession, folder: str, keyed: dict[str, Keyed] | None = None, outputs: dict[str, str] | None = None, buckets: int = 8):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.keyed, self.outputs = {**(keyed or {}), POSITIONS: _POSITIONS}, outputs or {}
        self.manifests = f"{self.folder}/manifests"
        self.buckets = self._latest().get("buckets", buckets)
        self._drafts: dict[str, list[str]] = {}

    def _committed(self) -> list[str]:
        return [name for name in files.names(self.spark, self.manifests) if name.endswith(".json")]

    def _latest(self) -> dict:
        committed = self._committed()
        return json.loads(files.read_text(self.spark, f"{self.manifests}/{committed[-1]}")) if committed else {}

    def commits(self) -> int:
        """Number of commits so far."""
        return len(self._committed())

    def _bucket(self, values: Iterable) -> F.Column:
        return F.pmod(F.xxhash64(*values), F.lit(self.buckets)).cast("int")

    def read(self, name: str, key: tuple | None = None) -> DataFrame:
        """A table as of the last commit; with ``key`` only the rows of that key, from the one bucket that may hold them."""
        if name in self.outputs:
            folders = []
            if self._committed():
                log = self.spark.read.schema("added map<string, array<string>>").json(f"{self.manifests}/*.json")
                folders = [row[0] for row in log.select(F.explode(F.col("added")[name])).collect()]
            return self._rows(self.outputs[name], folders)
        table, places = self.keyed[name], self._latest().get("tables", {}).get(name, {})
        if key is None:
            return self._rows(table.schema, places.values())
        types = self._rows(table.schema, []).schema
        wanted = [F.lit(value).cast(types[column].dataType) for column, value in zip(table.key, key, strict=True)]
        bucket = self.spark.range(1).select(self._bucket(wanted)).first()[0]
        rows = self._rows(table.schema, [places[str(bucket)]] if str(bucket) in places else [])
        for column, value in zip(table.key, wanted, strict=True):
            rows = rows.where(F.col(column).eqNullSafe(value))
        return rows

    def _rows(self, schema: str, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{folder}" for folder in folders]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        # An empty table that the optimizer knows to be empty, so that joins with it cost nothing.
        return self.spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).where(F.lit(False)).select("row.*")

    def land(self, rows: DataFrame, into: str | None = None) -> DataFrame:
        """Write rows that a batch needs more than once, and read them back.

        With ``into`` the written files become part of that output in the next commit.
        """
        folder = f"{into or 'landed'}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{folder}")
        if into:
            self._drafts.setdefault(into, []).append(folder)
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{folder}")

    def unread(self, batch: DataFrame, into: str | None = None) -> DataFrame:
        """Records of a batch, once each, whose positions no earlier commit has read; ``into`` as for ``land``."""
        self._drafts.clear()  # of a batch that failed before its commit
        return self.land(outside_ranges(once_per_position(batch), self.read(POSITIONS)), into)

    def _write_buckets(self, name: str, rows: DataFrame) -> dict[str, str]:
        table, folder = self.keyed[name], f"{name}/{uuid.uuid4().hex}"
        placed = rows.select(*self._rows(table.schema, []).columns).withColumn("_bucket", self._bucket(table.key))
        # Spark splits buckets that are large and joins small ones.
        placed = placed.hint("rebalance", "_bucket").sortWithinPartitions("_bucket", *table.key, *table.order)
        placed.write.partitionBy("_bucket").parquet(f"{self.folder}/{folder}")
        written = [entry for entry in files.names(self.spark, f"{self.folder}/{folder}") if entry.startswith("_bucket=")]
        return {entry.split("=")[1]: f"{folder}/{entry}" for entry in written}

    def commit(
        self,
        merge: dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame]]] | None = None,
        replace: dict[str, DataFrame] | None = None,
        add: dict[str, DataFrame] | None = None,
        read: DataFrame | None = None,
    ) -> None:
        """Change tables together.

        ``merge`` gives new rows of keyed tables and a function that takes these and the stored rows of
        the same buckets to what the buckets hold from now on.  ``replace`` gives all rows of keyed
        tables, ``add`` more rows of outputs.  ``read`` are the records whose positions count as read.
        """
        latest, merge = self._latest(), dict(merge or {})
        tables = dict(latest.get("tables", {}))
        if read is not None:
            merge[POSITIONS] = offset_ranges(read), merge_ranges
        for name, (fresh, combine) in merge.items():
            fresh, places = self.land(fresh), tables.get(name, {})
            touched = {str(row[0]) for row in fresh.select(self._bucket(self.keyed[name].key)).distinct().collect()}
            stored = self._rows(self.keyed[name].schema, [folder for bucket, folder in places.items() if bucket in touched])
            kept = {bucket: folder for bucket, folder in places.items() if bucket not in touched}
            tables[name] = {**kept, **self._write_buckets(name, combine(stored.unionByName(fresh)))}
        for name, rows in (replace or {}).items():
            tables[name] = self._write_buckets(name, rows)
        for name, rows in (add or {}).items():
            self.land(rows.select(*self._rows(self.outputs[name], []).columns), name)
        manifest = {"buckets": self.buckets, "tables": tables, "added": self._drafts}
        files.write_new_text(self.spark, f"{self.manifests}/{self.commits():012d}.json", json.dumps(manifest))
        self._drafts = {}

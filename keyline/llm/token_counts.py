"""Token counts of texts, from a cache of counts by content digest.

The cache is a Parquet folder with a row for each content and tokenizer version,
both as SHA-256 digests.  Contents are joined with it, each distinct content that
it lacks is encoded once, and the new counts are appended, so later runs encode
only what is new.  Two runs that append the same content at once do no harm.

Null texts count as empty, which have no tokens.  Repeated rows and texts share
one cache row and each get their count.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.llm.arrow_text import slices
from keyline.llm.chunks import ChunkTable, library_tokenizer
from keyline.session import job_folder

CACHE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


@lru_cache(2)
def _counter(definition: str) -> ChunkTable:
    tokenizer = library_tokenizer(definition)
    return ChunkTable(lambda chunks: [len(ids) for ids in tokenizer(chunks)])


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    drops_white_space: bool = False,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` names the Parquet folder to read and extend; without it a new one is
    begun.  Set ``drops_white_space`` for tokenizers to which runs of white space are
    one separator: contents that differ only there then share a cache row.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    shipped = spark.sparkContext.broadcast(definition)
    cache = cache or job_folder(spark, "token-counts")
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    text = F.coalesce(docs[text_column], F.lit(""))
    content = F.regexp_replace(text, r"[ \t\n\r]{2,}", " ") if drops_white_space else text
    keyed = docs.select(docs[id_column].alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content"))
    keyed = keyed.withColumn("digest", F.unhex(F.sha2("content", 256)))

    def counts() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shipped.value)
        for batch in slices(batches, "content"):
            found = [sum(parts) for parts in counter(batch.column("content").to_pylist())]
            names = pa.array([version] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([names, batch.column("digest"), pa.array(found, pa.int64())], CACHE.names)

    misses = keyed.select("digest", "content").join(counts(), "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    return keyed.drop("content").join(counts(), "digest").select("doc_id", "n_bytes", "n_tokens")

"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet`` and
its sister tables, works on whole tables, and returns one row per document or
page.  Digest columns stand for long outputs, so that results can be compared.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import byte_bpe, common_lines, decontamination, licenses, repeats, repetition, simhash, site_style, token_counts, token_shards, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated words and lines of every document, and whether it is kept."""
    return repetition.repetition_report(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"), ranks)
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    return byte_bpe.decode_documents(encoded, ranks).select("doc_id", "n_tokens", *digests)


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens pass ``limit``."""
    counted = token_counts.count_tokens(
        _table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), cache, drops_white_space=True
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id in its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by their checksum, is held out from fitting."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0)) == 0
    model = toxicity.fit_documents(docs, labels.where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return site_style.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have too."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, as read back from compressed shards."""
    folder = token_shards.write_shards(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    ids = token_shards.read_shards(spark, folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents have."""
    cut = common_lines.drop_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

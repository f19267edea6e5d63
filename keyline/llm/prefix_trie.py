"""The trie of conversations that begin alike.

A node stands for a beginning that one or more conversations have: their first turns, equal
in role and text.  Serving or training on such conversations can reuse what was computed
for the shared turns.

Turns are compared in blocks first.  Each conversation is cut into blocks of a fixed number
of turns; a digest names all turns up to a block's end.  Conversations with equal digests are
grouped, one row for each block instead of each turn.  Where all that share a block's start
share its end too, the turns inside are nodes with the same conversations and need no
comparison.  Only where they diverge inside the block are its turns grouped one by one, and
then one conversation stands for all that agree on the whole block.

What is summed over subtrees comes from paths.  Each node belongs to the smallest
conversation that has it, so a conversation's own nodes are the end of its path, and the
nodes above belong to smaller ones.  Its own sum is added to each of those once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.lookup import look_up
from keyline.session import job_folder

#: Turns in a block.
BLOCK_TURNS = 4

#: Column expression of the root, the beginning without turns.
_ROOT = "named_struct('depth', 0, 'a', 0L, 'b', 0L)"


def _blocks(turns: DataFrame, length: int) -> DataFrame:
    """One row for each block of a conversation: the beginnings at its start and end, and all inside (``inner``)."""
    texts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    path = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    steps = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", *texts).withColumn("depth", F.row_number().over(path))
    # A beginning is named by the combined hashes of its turns, each with its place, 128 bits in all.
    steps = steps.withColumn("ha", F.xxhash64("depth", "role", "text")).withColumn("hb", F.xxhash64(F.lit(1), "depth", "role", "text"))
    steps = steps.select(
        "conv_id",
        F.struct("depth", F.bit_xor("ha").over(path).alias("a"), F.bit_xor("hb").over(path).alias("b")).alias("node"),
        "ha",
        "hb",
        F.char_length("text").cast("long").alias("chars"),
        F.lead("depth").over(path).isNull().alias("ends"),
    )
    node = F.col("node")
    above = F.struct((node["depth"] - 1).alias("depth"), node["a"].bitwiseXOR(F.col("ha")).alias("a"), node["b"].bitwiseXOR(F.col("hb")).alias("b"))
    inner = F.struct("node", above.alias("above"), "chars")
    blocks = steps.groupBy("conv_id", F.floor((node["depth"] - 1) / length).alias("block")).agg(
        F.sort_array(F.collect_list(inner)).alias("inner"), F.max("ends").alias("ends")
    )
    return blocks.select("conv_id", F.col("inner")[0]["above"].alias("start"), F.element_at("inner", -1)["node"].alias("end"), "ends", "inner")


def _nodes(blocks: DataFrame, folder: str) -> DataFrame:
    """Nodes below the root: ``node``, ``above``, smallest ``conv_id``, ``convs``, how many of them end here, ``chars`` of the last turn."""
    alike = blocks.groupBy("start", "end").agg(
        F.count("*").alias("convs"), F.count_if("ends").alias("ended"), F.min("conv_id").alias("conv_id"), F.any_value("inner").alias("inner")
    )
    alike.write.parquet(f"{folder}/alike")
    alike = blocks.sparkSession.read.parquet(f"{folder}/alike")
    forks = alike.groupBy("start").agg(F.count("*").alias("ways")).where("ways > 1")
    forks.write.parquet(f"{folder}/forks")
    marked = look_up(alike, blocks.sparkSession.read.parquet(f"{folder}/forks"), "start", "ways", "left")
    last = F.col("inner.node") == F.col("end")
    nodes = marked.select("convs", "ended", "conv_id", "end", "ways", F.explode("inner").alias("inner")).select(
        "inner.*", "conv_id", "convs", F.when(last, F.col("ended")).otherwise(0).alias("ended"), "ways"
    )
    split = nodes.where("ways is not null").groupBy("node").agg(
        F.any_value("above").alias("above"), F.any_value("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.sum("convs").alias("convs"), F.sum("ended").alias("ended"),
    )
    return nodes.where("ways is null").drop("ways").unionByName(split)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    The ids of a node stream through the hash in order, so a node with very many takes no memory.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if key == node:
                    running.update(f",{conv_id}".encode())
                    continue
                if running:
                    done.append({"node": node, "ends_sha256": running.hexdigest()})
                node, running = key, hashlib.sha256(str(conv_id).encode())
            yield _rows(done, batch.schema.field("node"))
            kind = batch.schema.field("node")
        if running:
            yield _rows([{"node": node, "ends_sha256": running.hexdigest()}], kind)

    def _rows(found: list[dict], node: pa.Field) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, pa.schema([node, ("ends_sha256", pa.string())]))

    schema = f"node {ends.schema['node'].dataType.simpleString()}, ends_sha256 string"
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name the ``conv_id`` of all conversations, once each, so that those without turns count too.
    Returns one row for each node:

    * ``conv_id``: the smallest conversation that begins so, and ``depth``, the number of turns; they name the node,
    * ``parent_conv_id``: the ``conv_id`` of the node one turn above, null for the root, which has no turns,
    * ``n_convs``: conversations that begin so; ``n_children``: nodes one turn below,
    * ``n_leaves``: nodes without children in the subtree, and ``saved_tokens``: characters of the turns
      in the subtree that were said before, each counted once for every conversation but the first,
    * ``ends_sha256``: digest of the ids of the conversations that end here.

    Turns are taken by number, those without one first, and by role and text where numbers are equal.
    A null role or text counts as empty.  Rows without a ``conv_id`` and other columns are left out.
    Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    folder = job_folder(spark, "conversation-trie")
    _blocks(turns, block_turns).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    ends = blocks.where("ends").select(F.col("end").alias("node"), "conv_id")
    if conversations is not None:
        silent = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(F.expr(_ROOT).alias("node"), "conv_id"))
        ends.write.parquet(f"{folder}/ends")
        ends = spark.read.parquet(f"{folder}/ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("convs"), F.count_if(F.col("node.depth") == 0).alias("ended")).where("convs > 0")
    nodes = _nodes(blocks, folder).unionByName(
        root.withColumns({"node": F.expr(_ROOT), "above": F.lit(None).cast(blocks.schema["end"].dataType), "chars": F.lit(0).cast("long")})
    )

    own = Window.partitionBy("conv_id").orderBy(F.desc("node.depth"))
    saved, leaf = (F.col("convs") - 1) * F.col("chars"), (F.col("convs") == F.col("ended")).cast("long")
    nodes.withColumns(
        {"saved": F.sum(saved).over(own), "leaves": F.sum(leaf).over(own), "below": (F.row_number().over(own) > 1).cast("long")}
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # A conversation's own nodes begin at the top of its path; all above belong to smaller conversations.
    top = F.min_by(F.struct("node", "above", "saved", "leaves"), "node.depth")
    paths = nodes.groupBy("conv_id").agg(top.alias("top")).select("conv_id", "top.*").where("above is not null")
    paths.write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    shared = blocks.select("conv_id", "start", "inner").join(paths.drop("node"), "conv_id").where("start.depth <= above.depth")
    passed = F.filter(F.col("inner.above"), lambda node: node["depth"] <= F.col("above.depth"))
    added = shared.select(F.explode(passed).alias("node"), "above", "saved", "leaves").groupBy("node").agg(
        F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"), F.count_if(F.col("node") == F.col("above")).alias("branches")
    )
    whole = nodes.join(added, "node", "left").join(_digests(ends), "node", "left")
    whole.write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")

    parents = whole.where("branches > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "branches")
    upper = look_up(paths.select("conv_id", "node", "above"), parents, "above", "branches").select("node", "parent_conv_id")
    within = F.when(F.col("above").isNotNull(), F.col("conv_id"))
    return whole.join(upper, "node", "left").select(
        "conv_id",
        F.col("node.depth").cast("long").alias("depth"),
        F.coalesce("parent_conv_id", within).alias("parent_conv_id"),
        F.col("convs").alias("n_convs"),
        (F.col("below") + F.coalesce("branches", F.lit(0))).alias("n_children"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

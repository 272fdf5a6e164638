"""The tree of shared openings of conversations, with totals for every subtree.

Conversations that start with the same turns share a path from the root, so the tree
shows how much text a prefix cache spares. Totals are rolled up in depth bands: every
node adds its figures to its ancestors within a band of fixed height, and the finished
totals of the nodes on top of each band then go to the band above. Those top nodes form
a tree of their own, smaller in depth by the height of a band, which is rolled up in the
same way. So a node is copied at most ``BAND`` times a level, and the number of levels
grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import Workspace

BAND = 16
BLOCK_TURNS = 4096
IDS_PER_BLOCK = 512
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["a", "b"]


def number_turns(turns: DataFrame, work: Workspace) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``position`` 1, 2, ... in each conversation.

    Turns are ordered by ``turn`` (null first), then role, then text; null role or text
    becomes empty. A sort over all turns gives the order, so a conversation of any
    length is spread over tasks; only its number of turns per sorted part is summed up.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = filled.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = work.save(placed.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    parts = placed.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    return placed.join(starts, ["conv_id", "part"]).select(
        "conv_id", "turn", "role", "text", (F.col("row") + F.col("start") + 1).alias("position")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn as the node its conversation reaches with it.

    A node is known by two 64-bit numbers, each the exclusive or of hashes of the turns
    up to it, mixed with their positions. Such numbers can be put together from blocks.
    """
    own = turns.select(
        "conv_id", F.col("position").alias("depth"), F.floor(F.col("position") / BLOCK_TURNS).alias("block"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        *[F.xxhash64(F.lit(seed), "position", "role", "text").alias(name) for seed, name in enumerate(NODE, 1)],
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = own.groupBy("conv_id", "block").agg(*[F.bit_xor(c).alias(c) for c in NODE])
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in NODE])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    reached = own.join(blocks, ["conv_id", "block"]).withColumns(
        {f"{c}_here": F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}_before")) for c in NODE}
    )
    return reached.select(
        "conv_id", "depth", "words", *[F.col(f"{c}_here").alias(c) for c in NODE],
        *[F.col(f"{c}_here").bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c in NODE],
    )


def _roll_up(nodes: DataFrame, steps: DataFrame, deepest: int, work: Workspace) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over every node's subtree, as (a, b, leaves, saved).

    ``nodes`` name one conversation each that passes through them; ``steps`` has the
    nodes (conv_id, depth, a, b) on the way of these conversations.
    """
    band = F.floor(F.col("depth") / BAND).alias("band")
    ways = work.save(steps.groupBy("conv_id", band).agg(F.collect_list(F.struct("depth", *NODE)).alias("way")))

    def to_ancestors(rows: DataFrame) -> DataFrame:
        met = rows.withColumn("band", band).join(ways, ["conv_id", "band"])
        up = F.explode(F.filter("way", lambda step: step["depth"] <= F.col("depth"))).alias("up")
        return met.select(up, "leaves", "saved").select("up.a", "up.b", "leaves", "saved")

    def total(rows: DataFrame) -> DataFrame:
        return work.save(rows.groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))

    within = total(to_ancestors(nodes))
    if deepest < BAND:
        return within
    tops = nodes.where(F.col("depth") % BAND == 0).select("conv_id", "depth", *NODE)
    above = _roll_up(
        tops.join(within, NODE).withColumn("depth", F.col("depth") / BAND),
        steps.where(F.col("depth") % BAND == 0).withColumn("depth", F.col("depth") / BAND),
        deepest // BAND, work,
    )
    finished = tops.where("depth > 0").join(above, NODE).withColumn("depth", F.col("depth") - 1)
    return total(within.unionByName(to_ancestors(finished.drop(*NODE))))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at a node.

    Ids are first joined in blocks of neighbouring ids. One task then reads the blocks of
    a node in order and never holds more than a batch of them.
    """
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    in_order = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return in_order.mapInPandas(digest, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, work: Workspace, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for the first d turns of all conversations that share them,
    the root (depth 0) for all conversations. It is named by its depth and its smallest
    conversation. ``conversations`` (conv_id) adds conversations without turns.

    Returns conv_id, depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (nodes without children in the subtree, itself included), saved_tokens (over
    the subtree, words of a node's last turn times all conversations but one) and
    ends_sha256 (of the ids that end at the node, ascending and comma-joined).

    Null roles and texts count as empty, turns without a number come first, rows without
    a conversation id are left out, other columns are ignored, and without conversations
    there are no nodes.
    """
    known = turns.where("conv_id is not null")
    members = known.select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    none = F.lit(None).cast("long")
    roots = members.distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
        *[F.lit(0).cast("long").alias(c) for c in NODE], *[none.alias(f"parent_{c}") for c in NODE],
    )
    steps = work.save(_prefixes(number_turns(known, work)).unionByName(roots))
    nodes = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "words", "parent_a", "parent_b")],
    )
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = work.save(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    figures = nodes.select(
        "conv_id", "depth", *NODE, (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _roll_up(figures, steps.select("conv_id", "depth", *NODE), deepest, work)
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("conv_id", "last.a", "last.b")
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, NODE).join(_end_digests(last), NODE, "left").join(parents, ["parent_a", "parent_b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

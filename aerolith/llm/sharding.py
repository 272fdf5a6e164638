"""Shards of near equal bytes, cut from the metadata space by a k-d tree.

A node splits at the byte-weighted median of its widest metadata column, until
every leaf holds one shard's bytes. Documents with like metadata so share a shard.
The medians are weighted percentiles over a bounded number of cells per column:
each task adds up its own rows, and no node is ever sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aerolith.llm.storage import Workspace

CELLS = 4096
TIE_STEPS = 1024


@dataclass
class Node:
    """A part of the metadata space that goes to ``shards`` shards, numbered from ``first``."""

    first: int
    shards: int
    column: str = ""
    cell: int = 0
    tie: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def shard(self) -> Column:
        """Number of the first shard of the leaf, as split so far, that a row falls into."""
        if self.left is None:
            return F.lit(self.first)
        here = F.col(self.column)
        goes_left = (here < self.cell) | ((here == self.cell) & (F.col("_tie") < self.tie))
        return F.when(goes_left, self.left.shard()).otherwise(self.right.shard())

    def open_leaves(self) -> list[Node]:
        """Leaves that still have to be split."""
        if self.left is not None:
            return self.left.open_leaves() + self.right.open_leaves()
        return [self] if self.shards > 1 else []


def text_bytes(text: str = "text") -> Column:
    """Weight of a document: the UTF-8 bytes of its text (none for null) plus 1."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _cell(documents: DataFrame, name: str) -> Column:
    """Place of a value on its column's axis, 0 for null: numbers on a logarithmic
    scale, anything else by a checksum."""
    if isinstance(documents.schema[name].dataType, NumericType):
        level = F.floor(F.log2(F.greatest(F.col(name).cast("double"), F.lit(0.0)) + 1) * 64)
        place = F.least(level, F.lit(CELLS - 2))
    else:
        place = F.pmod(F.crc32(F.col(name).cast("string")), F.lit(CELLS - 1))
    return F.coalesce(place + 1, F.lit(0)).cast("int")


def _axes(documents: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """The tree's columns: a cell per metadata column, and an order for rows of one cell
    in which equal texts stand together and a very common text can still be cut."""
    cells = {f"_axis{i}": _cell(documents, name) for i, name in enumerate(columns)}
    text = F.pmod(F.xxhash64("text"), F.lit(256))
    return cells | {"_tie": (text * 16 + F.pmod(F.xxhash64("doc_id"), F.lit(16))).cast("int")}


def _split(rows: DataFrame, root: Node, axes: Sequence[str], widths: dict[str, float]) -> None:
    """Split every open leaf of the tree in two."""
    leaves = {leaf.first: leaf for leaf in root.open_leaves()}
    shares = sorted({leaf.shards // 2 / leaf.shards for leaf in leaves.values()})
    inside = rows.withColumn("_node", root.shard()).where(F.col("_node").isin(list(leaves)))
    spans = inside.groupBy("_node").agg(
        F.sum("_size").alias("size"),
        *(F.min(a).alias(f"{a}_min") for a in axes),
        *(F.max(a).alias(f"{a}_max") for a in axes),
        *(F.percentile(a, F.array(*map(F.lit, shares)), F.col("_size")).alias(f"{a}_cut") for a in axes),
    ).collect()
    sizes = {}
    for span in spans:
        leaf, sizes[span["_node"]] = leaves[span["_node"]], span["size"]
        width = {a: (span[f"{a}_max"] - span[f"{a}_min"]) for a in axes}
        for a in axes:
            widths.setdefault(a, max(width[a], 1))
        leaf.column = max(axes, key=lambda a: width[a] / widths[a])
        leaf.cell = int(span[f"{leaf.column}_cut"][shares.index(leaf.shards // 2 / leaf.shards)])

    here, cut = F.lit(0), F.lit(0)
    for number, leaf in leaves.items():
        if number in sizes:
            here = F.when(F.col("_node") == number, F.col(leaf.column)).otherwise(here)
            cut = F.when(F.col("_node") == number, F.lit(leaf.cell)).otherwise(cut)
    steps = F.array(*(F.lit(i / TIE_STEPS) for i in range(TIE_STEPS + 1)))
    ties = inside.withColumn("_side", here - cut).where("_side <= 0").groupBy("_node").agg(
        F.sum(F.when(F.col("_side") < 0, F.col("_size")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("_side") == 0, F.col("_size")).otherwise(0)).alias("at"),
        F.percentile(F.when(F.col("_side") == 0, F.col("_tie")), steps, F.col("_size")).alias("marks"),
    ).collect()
    for row in ties:
        leaf = leaves[row["_node"]]
        missing = sizes[row["_node"]] * (leaf.shards // 2) / leaf.shards - row["below"]
        step = round(TIE_STEPS * missing / row["at"]) if row["at"] else 0
        leaf.tie = row["marks"][max(step, 0)] if row["at"] and step < TIE_STEPS else float(CELLS)
    for leaf in leaves.values():
        # A leaf without rows sends whatever may come to its last shard.
        leaf.column = leaf.column or axes[0]
        leaf.left = Node(leaf.first, leaf.shards // 2)
        leaf.right = Node(leaf.first + leaf.shards // 2, leaf.shards - leaf.shards // 2)


def assign_shards(documents: DataFrame, columns: Sequence[str], shards: int, work: Workspace) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, to documents (doc_id, text and ``columns``).

    Shards hold near equal bytes of text. ``columns`` are the metadata that the tree
    splits on; nulls are a value of their own. Equal texts with equal metadata stay
    in one shard unless a cut has to go through them. With fewer documents than shards
    some shards stay empty. A column called ``shard`` is replaced.
    """
    axes = _axes(documents, columns)
    rows = work.save(documents.select(text_bytes().alias("_size"), *(c.alias(n) for n, c in axes.items())))
    root = Node(0, shards)
    names, widths = [a for a in axes if a != "_tie"], {}
    while root.open_leaves():
        _split(rows, root, names, widths)
    return documents.withColumns(axes).withColumn("shard", root.shard()).drop(*axes)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write documents into one folder per ``shard`` below ``path`` and return them with
    ``slot``, their gapless number from 0 within the shard.

    A shard's files are of even size however large it is. Slots follow from the
    number of rows per file, so no shard is sorted or counted by one task.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("shard", "_file").agg(F.count("*").alias("_rows"))
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(offsets), "_file").withColumn("slot", F.col("_before") + F.col("_row")).drop(
        "_file", "_row", "_before"
    )

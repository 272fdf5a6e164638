"""Embeddings linked by cosine similarity, found by a subspace pigeonhole join.

At a cosine of c or more, unit vectors lie within a squared distance of 2 - 2c. Cut
into blocks of dimensions, one block must then hold no more than its share of that
distance. Vectors are rotated at random, so that blocks are alike, and every block
is range-joined on its own: strips as wide as the block's share of the distance
meet only themselves and the next strip. Every candidate is verified exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.linking import connected_components
from aerolith.llm.storage import Workspace

BLOCKS = 4
TILE_ROWS = 8192
PAIRS_AT_ONCE = 1 << 17
CELLS_AT_ONCE = 1 << 21


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, plain and rotated. Each row's rounding is its
    own, whatever rows are turned with it, so all tasks see the same distances."""
    plain = np.stack(vectors.to_list()).astype(np.float64)
    plain /= np.sqrt(np.einsum("ij,ij->i", plain, plain))[:, None]
    return plain, np.einsum("ij,jk->ik", plain, _rotation(plain.shape[1]))


def _edges(size: int) -> np.ndarray:
    """Where the blocks of a vector of ``size`` dimensions start and end."""
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def _strips(batches, reach: float):
    """The strip of every vector in every block."""
    for batch in batches:
        for size, part in batch.groupby(batch["embedding"].map(len)):
            turned, edges = _unit(part["embedding"])[1], _edges(size)
            for block, (start, end) in enumerate(zip(edges, edges[1:])):
                width = np.sqrt(reach * (end - start) / size) * (1 + 1e-9)
                yield pd.DataFrame({
                    "uid": part["uid"], "size": size, "block": block,
                    "strip": np.floor(turned[:, start] / width).astype(np.int32),
                })


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked rows, each group being named by its smallest row."""
    while True:
        low = np.minimum(roots[a], roots[b])
        if (roots[a] == low).all() and (roots[b] == low).all():
            return
        for side in (a, b):
            np.minimum.at(roots, roots[side], low)
            np.minimum.at(roots, side, low)
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _link_tiles(key: tuple, rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between two tiles of vectors, or within one.

    Returns a row per linked vector: how many vectors it links to, and one row of its
    group here. A pair counts in the block where it is nearest, and so only once.
    """
    size, block = int(key[0]), int(key[1])
    rows = rows.sort_values(["right", "uid"], ignore_index=True)
    plain, turned = _unit(rows["embedding"])
    edges, reach = _edges(size), 2 - 2 * min_cosine
    shares = reach * np.diff(edges) / size
    start, end = edges[block], edges[block + 1]
    cut = int((~rows["right"]).sum())
    alone = cut == len(rows) and key[2:4] == key[4:6]
    right = np.arange(len(rows)) if alone else np.arange(cut, len(rows))
    part = np.ascontiguousarray(turned[:, start:end])
    norms = np.einsum("ij,ij->i", part, part)
    copies = rows["copies"].to_numpy()
    links, roots = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    step = max(1, CELLS_AT_ONCE // max(len(right), 1))
    for low in range(0, cut, step):
        left = np.arange(low, min(low + step, cut))
        near = norms[left, None] + norms[right] - 2 * (part[left] @ part[right].T) <= shares[block] + 1e-9
        i, j = np.nonzero(near)
        a, b = left[i], right[j]
        if alone:
            a, b = a[a < b], b[a < b]
        for at in range(0, len(a), PAIRS_AT_ONCE):
            p, q = a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE]
            apart = np.add.reduceat((turned[p] - turned[q]) ** 2, edges[:-1], axis=1) / shares
            cosine = np.einsum("ij,ij->i", plain[p], plain[q])
            linked = (apart.argmin(axis=1) == block) & (cosine >= min_cosine)
            p, q = p[linked], q[linked]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            _join_roots(roots, p, q)
    found = np.flatnonzero(links)
    uid = rows["uid"].to_numpy()
    return pd.DataFrame({"a": uid[found], "b": uid[roots[found]], "links": links[found]})


def _tile_pairs(placed: DataFrame, work: Workspace) -> DataFrame:
    """Each vector with every pair of tiles in which it has to be compared.

    A strip with many vectors is cut into tiles, so no task holds a whole strip.
    """
    strips = placed.groupBy("size", "block", "strip").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    strips = work.save(strips)
    own = placed.join(strips, ["size", "block", "strip"]).withColumn("tile", F.pmod(F.xxhash64("uid"), F.col("tiles")).cast("int"))
    after = strips.select("size", "block", (F.col("strip") - 1).alias("strip"), F.col("tiles").alias("after"))
    before = strips.select("size", "block", (F.col("strip") + 1).alias("strip"), F.col("tiles").alias("before"))
    own = own.join(after, ["size", "block", "strip"], "left").join(before, ["size", "block", "strip"], "left")

    def tiles(count):
        return F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))

    def pair(s1, t1, s2, t2, right):
        return F.struct(s1.alias("s1"), t1.alias("t1"), s2.alias("s2"), t2.alias("t2"), right.alias("right"))

    strip, tile = F.col("strip"), F.col("tile")
    pairs = F.concat(
        F.transform(tiles("tiles"), lambda t: pair(strip, F.least(tile, t), strip, F.greatest(tile, t), tile > t)),
        F.transform(tiles("after"), lambda t: pair(strip, tile, strip + 1, t, F.lit(False))),
        F.transform(tiles("before"), lambda t: pair(strip - 1, t, strip, tile, F.lit(True))),
    )
    return own.select("uid", "size", "block", F.explode(pairs).alias("p")).select("uid", "size", "block", "p.*")


def link_vectors(vectors: DataFrame, work: Workspace, min_cosine: float = 0.95) -> DataFrame:
    """Links between embeddings (vec_id, embedding) at a cosine of ``min_cosine`` or more.

    Returns one row per vector: vec_id; n_links, the number of other vectors linked
    to it; component_id, the smallest vec_id that links lead to; and kept, whether
    that is its own. Equal vectors are compared once and counted each. Vectors that
    are null, zero or have null or non-finite components link with nothing, and
    vectors of different length never link.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    distinct = rows.where("sound").groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    distinct = work.save(distinct.withColumn("uid", F.monotonically_increasing_id()))

    reach = 2 - 2 * min_cosine
    placed = work.save(distinct.select("uid", "embedding").mapInPandas(
        lambda batches: _strips(batches, reach), "uid long, size int, block int, strip int"
    ))
    compared = _tile_pairs(placed, work).join(distinct.drop("first"), "uid")
    found = work.save(compared.groupBy("size", "block", "s1", "t1", "s2", "t2").applyInPandas(
        lambda key, part: _link_tiles(key, part, min_cosine), "a long, b long, links long"
    ))
    groups = connected_components(found.select("a", "b"), work)
    links = found.groupBy(F.col("a").alias("uid")).agg(F.sum("links").alias("links"))
    named = distinct.join(links, "uid", "left").join(groups.withColumnRenamed("id", "uid"), "uid", "left")
    named = work.save(named.withColumn("component", F.coalesce("component", "uid")))
    smallest = work.save(named.groupBy("component").agg(F.min("first").alias("component_id")))
    named = work.save(named.join(smallest, "component").select(
        "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ))
    linked = rows.where("sound").join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Groups of linked items, found without listing every pair of a group.

Items that may be alike share buckets. Each bucket first compares its members
with one pivot only, which joins up a large group of copies with one comparison
per member. The pivot is the member that meets most others over all its buckets, as
the text that others were copied from does; a much changed copy would join up few. Only then are members that are still apart compared with the others
of their bucket, so no link between two groups is missed. Their number can grow with the
square of a bucket of unlinked members, so large buckets are compared in blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import Workspace

MAX_ROUNDS = 60
MAP_WORDS = 1 << 18
#: Members of a bucket that a task holds at once while it forms pairs.
BLOCK = 500


def likely_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key``, a 64-bit hash, is among ``keys``, and a few others.

    Worth its pass before a join of long rows with few keys, as the others need not be
    shuffled. The keys are marked in a bitmap of at most ``MAP_WORDS`` 64-bit words, so
    what is broadcast stays under 10 MB; with more keys than bits it lets most rows pass.
    """
    slot = F.pmod(F.col(key), F.lit(64 * MAP_WORDS)).cast("int")
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)))
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(marks), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Label every item of ``edges`` (a, b) with the smallest item it is linked to.

    Returns (id, component). Alternating star contractions halve long chains; every
    step is a minimum per item and a join with those minima, so an item with very
    many links is spread over tasks. Null ends and self-links are ignored.
    """
    links = work.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    for _ in range(MAX_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = work.save(both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = work.save(links)
        low = work.save(links.groupBy("a").agg(F.min("b").alias("m")))
        joined = links.join(low, "a")
        links = work.save(
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(low.select("a", F.col("m").alias("b")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return work.save(links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots))


def pairs_apart(named: DataFrame, may_link: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (a, b) that share a bucket, may be linked and are in different components.

    ``named`` has (bucket, size, pivot, home, id, component, trait), where ``home`` is the
    pivot's component. Members at home are not paired with each other or with the pivot.
    A bucket's members are dealt to blocks, and those apart from home visit every block.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    apart = named.where("component <> home").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = named.withColumn("block", F.pmod(F.hash("id"), blocks))
    return (
        apart.alias("l").join(dealt.alias("r"), (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.block") == F.col("r.block")))
        .where("l.component <> r.component and r.id <> r.pivot")
        .where("r.component = r.home or l.id < r.id")
        .where(may_link(F.col("l.trait"), F.col("r.trait")))
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    )


def linked_groups(
    members: DataFrame,
    traits: DataFrame,
    measure: Callable[[DataFrame], DataFrame],
    may_link: Callable[[Column, Column], Column],
    work: Workspace,
) -> DataFrame:
    """Components of the items that ``measure`` links among those sharing a bucket.

    ``members`` has (bucket, id), and ``traits`` one row (id, trait) per item.
    ``may_link`` is a cheap condition on two items' traits that linked pairs meet. It
    is checked while pairs are formed, so a bucket of unlike items yields few pairs.
    ``measure`` takes pairs (a, b) and returns (a, b, linked).
    Returns (id, component) of the items that have a link.
    """
    members = work.save(members)
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = work.save(members.join(sizes, "bucket"))
    ranked = shared.join(shared.groupBy("id").agg(F.sum("size").alias("company")), "id")
    ranked = work.save(ranked.select("bucket", "size", "id", "company"))
    pivots = ranked.groupBy("bucket").agg(F.max(F.struct("company", "id")).alias("_top")).select("bucket", F.col("_top.id").alias("pivot"))
    shared = work.save(ranked.drop("company").join(pivots, "bucket"))
    near = (
        shared.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
        .join(traits.toDF("a", "_left"), "a").join(traits.toDF("b", "_right"), "b")
        .where(may_link(F.col("_left"), F.col("_right"))).select("a", "b")
    )
    near = work.save(measure(near))
    labels = connected_components(near.where("linked").select("a", "b"), work)

    named = (
        shared.join(labels, "id", "left")
        .join(labels.select(F.col("id").alias("pivot"), F.col("component").alias("home")), "pivot", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("home", F.coalesce("home", "pivot"))
    )
    named = work.save(named)
    unsettled = named.where("component <> home").select("bucket").distinct()
    named = work.save(named.join(unsettled, "bucket", "left_semi").join(traits, "id"))
    rest = pairs_apart(named, may_link).distinct()
    late = work.save(measure(rest).where("linked").select("a", "b"))
    if late.isEmpty():
        return labels
    return connected_components(late.unionByName(labels.select(F.col("id").alias("a"), F.col("component").alias("b"))), work)

"""Movies liked by the same members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Likes of one member that are paired in one go; longer lists are cut into tiles.
TILE_LIKES = 1000


def liked_together(likes: DataFrame, tile_likes: int = TILE_LIKES) -> DataFrame:
    """``a, b, n_both`` for every two movies (a < b) that a member of ``likes`` (user_id,
    movie_id, distinct) likes both of.

    A member's likes are dealt into tiles of about ``tile_likes`` movies, and every two
    tiles meet under a key of their own. So the pairs of a member who likes very many
    movies are spread over tasks, and each pair is still counted once.
    """
    sizes = likes.groupBy("user_id").agg(F.ceil(F.count("*") / tile_likes).alias("tiles"))
    dealt = likes.join(sizes, "user_id").withColumn("tile", F.pmod(F.xxhash64("movie_id"), F.col("tiles")))
    first = dealt.select(
        "user_id", F.col("tile").alias("i"), F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("j"),
        F.col("movie_id").alias("left"),
    )
    second = dealt.select(
        "user_id", F.explode(F.sequence(F.lit(0).cast("long"), "tile")).alias("i"), F.col("tile").alias("j"),
        F.col("movie_id").alias("right"),
    )
    pairs = first.join(second, ["user_id", "i", "j"]).where("i < j or left < right")
    return pairs.groupBy(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).agg(
        F.count("*").alias("n_both")
    )


def liked_by_enough(likes: DataFrame, min_both: int) -> DataFrame:
    """``a, b, n_both`` for every two movies (a < b) that ``min_both`` members or more like both of.

    Most pairs come from the few members with very many likes, and most of those have no
    other member. So each movie first leaves out its ``min_both - 2`` fans with the most
    likes. Two movies with ``min_both`` common fans still share two then, as one left out
    of either is among the first in both orders. Only for pairs that do, the fans left out
    are looked up and counted too.
    """
    left_out = max(min_both - 2, 0)
    sizes = likes.groupBy("user_id").agg(F.count("*").alias("n_likes"))
    busiest = Window.partitionBy("movie_id").orderBy(F.desc("n_likes"), "user_id")
    heads = (
        likes.join(sizes, "user_id").withColumn("place", F.row_number().over(busiest))
        .where(F.col("place") <= left_out).select("user_id", "movie_id")
    )
    some = liked_together(likes.join(heads, ["user_id", "movie_id"], "left_anti")).where(F.col("n_both") >= min_both - left_out)
    fans = heads.groupBy("movie_id").agg(F.collect_list("user_id").alias("fans"))
    none = F.array().cast("array<long>")
    sides = some.join(fans.toDF("a", "fans_a"), "a", "left").join(fans.toDF("b", "fans_b"), "b", "left").withColumns(
        {"fans_a": F.coalesce("fans_a", none), "fans_b": F.coalesce("fans_b", none)}
    )
    asked = sides.select("a", "b", "n_both", F.explode_outer(F.concat(
        F.transform("fans_a", lambda u: F.struct(u.alias("user_id"), F.col("b").alias("movie_id"))),
        F.transform(F.array_except("fans_b", "fans_a"), lambda u: F.struct(u.alias("user_id"), F.col("a").alias("movie_id"))),
    )).alias("asked")).select("a", "b", "n_both", "asked.*")
    found = asked.join(likes.withColumn("liked", F.lit(1)), ["user_id", "movie_id"], "left")
    whole = found.groupBy("a", "b", "n_both").agg(F.count("liked").alias("more"))
    return whole.select("a", "b", (F.col("n_both") + F.col("more")).alias("n_both")).where(F.col("n_both") >= min_both)


def similar_movies(ratings: DataFrame, min_rating: int = 4, min_both: int = 5, k: int = 10) -> DataFrame:
    """For every movie the ``k`` movies most often liked by the same members.

    A member likes a movie with one rating of ``min_rating`` or more; null ratings don't
    count, repeated ones make one like. ``similarity`` is the number of members who like
    both movies (``n_both``, at least ``min_both``) divided by those who like either. Ties
    go to the larger ``n_both``, then to the smaller id. Movies with fewer than
    ``min_both`` likes can't have partners and are dropped before pairs are built.
    """
    likes = ratings.where(F.col("rating") >= min_rating).select("user_id", "movie_id").where(
        "user_id is not null and movie_id is not null"
    ).distinct()
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_both)
    both = liked_by_enough(likes.join(fans, "movie_id", "left_semi"), min_both)
    scored = (
        both.join(fans.toDF("a", "n_a"), "a").join(fans.toDF("b", "n_b"), "b")
        .withColumn("similarity", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both")))
    )
    ways = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    partners = scored.select(ways.alias("way"), "n_both", "similarity").select(
        F.col("way.x").alias("movie_id"), F.col("way.y").alias("similar_id"), "n_both", "similarity"
    )
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("n_both"), "similar_id")
    ranked = partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("movie_id", "rank", "similar_id", "n_both", "similarity")

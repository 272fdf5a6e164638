"""Ratings that members are likely to give, learned from earlier ratings of all members.

A prediction starts from the mean of all ratings. A movie's own mean moves it as far as
the movie's number of ratings supports, and what members of like taste thought of like
movies moves it further.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.operators.sequence import dense_position

LOWEST, HIGHEST = 1.0, 5.0
#: Movies that are scored in one pass over the members.
MOVIES_AT_ONCE = 20_000
MEMBERS_AT_ONCE = 256


@dataclass
class RatingModel:
    """What ratings tell of movies (movie_id, above, taste) and members (user_id, taste).

    ``above`` is how far a movie lies above ``mean``; two tastes multiplied give what a
    member adds to that. Tastes are null where there is nothing to learn them from.
    """

    mean: float
    movies: DataFrame
    members: DataFrame


def _movie_offsets(rated: DataFrame) -> tuple[float | None, DataFrame]:
    """The mean of all ratings, and how far each movie lies above it.

    The offset of a movie with few ratings is drawn towards 0, by as many imagined average
    ratings as the spread within movies is larger than that between them.
    """
    movies = rated.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") ** 2).alias("squares")
    )
    t = movies.agg(
        F.count("*").alias("movies"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("squares").alias("squares"),
        F.sum(F.col("s") ** 2 / F.col("n")).alias("explained"), F.sum(F.col("n") ** 2).alias("sizes"),
    ).first()
    if not t.n:
        return None, movies.select("movie_id", F.lit(0.0).alias("above"))
    mean, between = t.s / t.n, 0.0
    if 1 < t.movies < t.n:
        within = (t.squares - t.explained) / (t.n - t.movies)
        size = (t.n - t.sizes / t.n) / (t.movies - 1)
        between = ((t.explained - t.s * mean) / (t.movies - 1) - within) / size
    if between <= 0:
        return mean, movies.select("movie_id", F.lit(0.0).alias("above"))
    above = (F.col("s") - F.col("n") * mean) / (F.col("n") + max(within, 0.0) / between)
    return mean, movies.select("movie_id", above.alias("above"))


def learn_ratings(ratings: DataFrame, tastes: int = 8, penalty: float = 0.5, blocks: int = 10) -> RatingModel:
    """Learn from ratings (user_id, movie_id, rating) by alternating least squares.

    Several ratings of one movie by one member count as their mean, null ratings not at
    all. ``penalty`` keeps out tastes that are no clearer than chance makes them with some
    twenty ratings a member. ``blocks`` is the number of parts that members and movies are
    dealt into. Without any rating every prediction is the middle of the scale.
    """
    known = ratings.where("rating is not null and user_id is not null and movie_id is not null")
    rated = known.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    mean, movies = _movie_offsets(rated)
    if mean is None:
        empty = F.lit(None).cast("array<float>").alias("taste")
        return RatingModel((LOWEST + HIGHEST) / 2, movies.select("*", empty), rated.select("user_id", empty))
    movies = dense_position(movies, [], "movie_id", "item").withColumn("item", F.col("item").cast("int"))
    members = dense_position(rated.select("user_id").distinct(), [], "user_id", "member")
    members = members.withColumn("member", F.col("member").cast("int"))
    rest = rated.join(movies, "movie_id").join(members, "user_id").select(
        "member", "item", (F.col("rating") - mean - F.col("above")).cast("float").alias("rest")
    )
    fitted = ALS(
        rank=tastes, regParam=penalty, userCol="member", itemCol="item", ratingCol="rest", seed=1,
        numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=5,
    ).fit(rest)
    return RatingModel(
        mean,
        movies.join(fitted.itemFactors.toDF("item", "taste"), "item", "left").select("movie_id", "above", "taste"),
        members.join(fitted.userFactors.toDF("member", "taste"), "member", "left").select("user_id", "taste"),
    )


def _on_scale(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(LOWEST)), F.lit(HIGHEST))


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, movie_id) with ``predicted``, the expected rating.

    Members and movies that the model doesn't know count as average.
    """
    both = pairs.join(model.movies.withColumnRenamed("taste", "_movie"), "movie_id", "left").join(
        model.members.withColumnRenamed("taste", "_member"), "user_id", "left"
    )
    products = F.zip_with("_movie", "_member", lambda x, y: x.cast("double") * y)
    personal = F.coalesce(F.aggregate(products, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))
    score = F.lit(model.mean) + F.coalesce("above", F.lit(0.0)) + personal
    return both.select(*pairs.columns, _on_scale(score).alias("predicted"))


def _tastes(column: pd.Series, size: int) -> np.ndarray:
    return np.stack([np.zeros(size) if taste is None else np.asarray(taste, dtype=np.float64) for taste in column])


def best_unrated(model: RatingModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every member of ``ratings`` the ``k`` movies with the highest prediction among
    those that the member has not rated: user_id, rank, movie_id, predicted.

    Movies are scored in blocks of ``MOVIES_AT_ONCE``, which are sent to all tasks one
    after the other. As a member has rated n movies, the best n + ``k`` of a block hold the
    ``k`` best unrated ones, so only those leave a task. Ties go to the smaller movie_id.
    """
    spark = ratings.sparkSession
    rated = ratings.where("user_id is not null and movie_id is not null").select("user_id", "movie_id").distinct()
    members = rated.groupBy("user_id").agg(F.count("*").alias("n")).join(model.members, "user_id", "left")
    movies = dense_position(rated.select("movie_id").distinct(), [], "movie_id", "_at").join(model.movies, "movie_id", "left")
    schema = "user_id long, movie_id long, score double"
    scored = spark.createDataFrame([], schema)
    for start in range(0, movies.count(), MOVIES_AT_ONCE):
        block = movies.where(F.col("_at").between(start, start + MOVIES_AT_ONCE - 1)).sort("movie_id").toPandas()
        size = max((len(taste) for taste in block["taste"] if taste is not None), default=1)
        shared = spark.sparkContext.broadcast(
            (block["movie_id"].to_numpy(), block["above"].fillna(0).to_numpy() + model.mean, _tastes(block["taste"], size))
        )

        def score(batches: Iterator[pd.DataFrame], shared=shared, size=size) -> Iterator[pd.DataFrame]:
            ids, base, tastes = shared.value
            for batch in batches:
                for low in range(0, len(batch), MEMBERS_AT_ONCE):
                    part = batch.iloc[low:low + MEMBERS_AT_ONCE]
                    scores = base + _tastes(part["taste"], size) @ tastes.T
                    best = np.argsort(-scores, axis=1, kind="stable")
                    chosen = np.arange(len(ids)) < part["n"].to_numpy()[:, None] + k
                    row = np.nonzero(chosen)[0]
                    yield pd.DataFrame({
                        "user_id": part["user_id"].to_numpy()[row], "movie_id": ids[best[chosen]], "score": scores[row, best[chosen]],
                    })

        scored = scored.unionByName(members.select("user_id", "n", "taste").mapInPandas(score, schema))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    ranked = scored.join(rated, ["user_id", "movie_id"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", "movie_id", _on_scale(F.col("score")).alias("predicted"))


def prediction_errors(predicted: DataFrame, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Mean squared error of ``predicted`` on ``later`` ratings, beside that of every movie's
    mean among the ``earlier`` ones (the mean of all for a movie without any): n_ratings,
    error, movie_mean_error."""
    means = earlier.groupBy("movie_id").agg(F.avg("rating").alias("_mean"))
    overall = F.broadcast(earlier.agg(F.avg("rating").alias("_overall")))
    both = later.where("rating is not null").join(predicted, ["user_id", "movie_id"]).join(means, "movie_id", "left").join(overall)
    plain = F.coalesce("_mean", "_overall")
    return both.agg(
        F.count("*").alias("n_ratings"), F.avg((F.col("rating") - F.col("predicted")) ** 2).alias("error"),
        F.avg((F.col("rating") - plain) ** 2).alias("movie_mean_error"),
    )

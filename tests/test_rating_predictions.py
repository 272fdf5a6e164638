"""Predicted ratings on members and movies made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aerolith.operators import ratings as rt

RATINGS = "user_id long, movie_id long, rating int"


def two_tastes(spark, members=60, movies=50, each=25):
    """Even members like even movies and dislike the others; odd members feel the reverse."""
    rng = random.Random(4)
    seen = [(u, m, 5 if (u + m) % 2 == 0 else 1) for u in range(members) for m in rng.sample(range(movies), each)]
    told = {(u, m) for u, m, _ in seen}
    rest = [(u, m, 5 if (u + m) % 2 == 0 else 1) for u in range(members) for m in range(movies) if (u, m) not in told]
    return spark.createDataFrame(seen, RATINGS), spark.createDataFrame(rest, RATINGS)


def test_predictions_follow_the_members_own_taste(spark):
    earlier, later = two_tastes(spark)
    predicted = rt.predict_ratings(rt.learn_ratings(earlier), later.select("user_id", "movie_id"))
    errors = rt.prediction_errors(predicted, earlier, later).first()
    assert errors.n_ratings == later.count() and errors.error < errors.movie_mean_error / 2


def test_best_unrated_movies_equal_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(rt, "MOVIES_AT_ONCE", 13)
    earlier, later = two_tastes(spark, members=12)
    extra = spark.createDataFrame([(999, 3, None), (999, 777, 4)], RATINGS)
    model, known = rt.learn_ratings(earlier), earlier.unionByName(extra)
    found = {(r.user_id, r["rank"]): (r.movie_id, r.predicted) for r in rt.best_unrated(model, known, 4).collect()}
    told = {(r.user_id, r.movie_id) for r in known.collect()}
    users, movies = {u for u, _ in told}, {m for _, m in told}
    pairs = spark.createDataFrame([(u, m) for u in users for m in movies if (u, m) not in told], "user_id long, movie_id long")
    scores = {(r.user_id, r.movie_id): r.predicted for r in rt.predict_ratings(model, pairs).collect()}
    assert len(found) == 4 * len(users)
    for user in users:
        best = sorted((p for (u, _), p in scores.items() if u == user), reverse=True)[:4]
        mine = [found[user, rank] for rank in range(1, 5)]
        assert [p for _, p in mine] == pytest.approx(best)
        assert all(scores[user, movie] == pytest.approx(p) for movie, p in mine)


def test_movie_means_count_by_their_number_of_ratings(spark):
    """Movies differ much and members little, so a movie's own mean is nearly its prediction."""
    rows = [(u, m, 1 + m % 5) for u in range(30) for m in range(20) if (u + m) % 3]
    model = rt.learn_ratings(spark.createDataFrame(rows, RATINGS))
    pairs = spark.createDataFrame([(500, 4), (500, 0), (0, 999)], "user_id long, movie_id long")
    found = {(r.user_id, r.movie_id): r.predicted for r in rt.predict_ratings(model, pairs).collect()}
    assert found[500, 4] == pytest.approx(5, abs=0.1) and found[500, 0] == pytest.approx(1, abs=0.1)
    assert found[0, 999] == pytest.approx(model.mean)


def test_no_earlier_ratings_give_the_middle_of_the_scale(spark):
    model = rt.learn_ratings(spark.createDataFrame([(1, 2, None)], RATINGS))
    pairs = spark.createDataFrame([(1, 2), (None, None)], "user_id long, movie_id long")
    assert {r.predicted for r in rt.predict_ratings(model, pairs).collect()} == {3.0}
    assert rt.best_unrated(model, pairs.limit(1).withColumn("rating", F.lit(1)), 3).count() == 0

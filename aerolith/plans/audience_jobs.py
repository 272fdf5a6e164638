"""Jobs over members, page visits, movies and ratings.

The ``*_SQL`` constants state results in DuckDB SQL over views named after the
tables (``members``, ``page_visits``, ``movies``, ``ratings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators import audience as au
from aerolith.operators import ratings as rt
from aerolith.operators import recommend, sessions
from aerolith.session import ensure_checkpoint_dir, materialize, read_table, run_dir
from aerolith.sinks.files import delimited_sink, header_csv_sink
from aerolith.sources.files import delimited_scan

# Column names written in the header of the rated-movies file.
RATED_HEADER = ("movieId", "genres", "rating", "title")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


COHORT_VISITS_SQL = """
SELECT v.user_id, m.age, v.page, v.visited_at FROM page_visits v
JOIN members m ON v.user_id = m.user_id WHERE m.age BETWEEN 18 AND 25
"""


def cohort_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits by members aged 18 to 25."""
    return au.cohort_visits(_t(spark, tables_dir, "members"), _t(spark, tables_dir, "page_visits"))


TOP_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, page) AS INTEGER) AS rank, page, count FROM (
  SELECT page, count(*) AS count FROM (""" + COHORT_VISITS_SQL + """) GROUP BY page)
ORDER BY count DESC, page LIMIT 5
"""


def top_pages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five most visited pages of the cohort; writes ``page<TAB>count`` lines."""
    out = run_dir(spark, "top_pages")
    ranked = materialize(au.top_pages(_t(spark, tables_dir, "members"), _t(spark, tables_dir, "page_visits"), k),
                         out + "/result")
    delimited_sink(ranked.orderBy("rank").select("page", "count").coalesce(1), out + "/text")
    return ranked.orderBy("rank")


MALE_LAWYER_COUNT_SQL = """
SELECT count(*) AS n FROM members WHERE gender = 'M' AND occupation = 'lawyer'
"""


def male_lawyer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of members who are exactly ``M`` and ``lawyer``."""
    return au.cohort_count(_t(spark, tables_dir, "members"), "M", "lawyer")


OLDEST_FEMALE_LAWYER_SQL = """
WITH c AS (SELECT * FROM members WHERE gender = 'F' AND occupation = 'lawyer' AND age IS NOT NULL)
SELECT DISTINCT user_id, age FROM c WHERE age = (SELECT max(age) FROM c)
"""


def oldest_female_lawyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every female lawyer tied at the highest age."""
    return au.oldest_in_cohort(_t(spark, tables_dir, "members"), "F", "lawyer")


MEMBER_DELIMITED_LOAD_SQL = r"""
SELECT user_id, age, gender, occupation,
       CASE WHEN regexp_full_match(postcode, '[0-9]+') THEN TRY_CAST(postcode AS INTEGER) END AS zip_int
FROM members
"""


def member_delimited_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members typed, with a non-integer postcode turned into a null ``zip_int``."""
    return au.member_typed_load(_t(spark, tables_dir, "members"))


GENRE_COUNT_SQL = """
SELECT genre, count(*) AS count FROM (
  SELECT unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies
  WHERE lower(substr(title, 1, 1)) = 'a')
GROUP BY genre ORDER BY genre
"""


def genre_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies starting with ``a`` (any case), counted per genre."""
    return au.genre_count(_t(spark, tables_dir, "movies"), "a")


TITLES_BY_INITIAL_SQL = """
SELECT movie_id, title FROM movies WHERE lower(substr(title, 1, 1)) = 'a'
"""


def titles_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose title starts with ``a`` or ``A``."""
    return au.initial_filter(_t(spark, tables_dir, "movies"), "a").select("movie_id", "title")


RATED_IN_GENRE_SQL = """
SELECT movie_id, 'Adventure' AS genre, 5 AS rating, title FROM movies
WHERE list_contains(string_split(genres, '|'), 'Adventure')
  AND movie_id IN (SELECT movie_id FROM ratings WHERE rating = 5)
"""


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.rated_in_genre(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


def rated_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adventure movies with at least one rating of 5."""
    return _rated(spark, tables_dir)


FIRST_RATED_IN_GENRE_SQL = RATED_IN_GENRE_SQL + " ORDER BY movie_id LIMIT 20"


def first_rated_in_genre(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """First twenty rated Adventure movies by id; writes tab-separated lines in id order."""
    out = run_dir(spark, "first_rated_in_genre")
    first = materialize(au.first_by_id(_rated(spark, tables_dir), k), out + "/result")
    delimited_sink(first.orderBy("movie_id").coalesce(1), out + "/text")
    return first.orderBy("movie_id")


RATED_IN_GENRE_HEADER_FILE_SQL = FIRST_RATED_IN_GENRE_SQL


def rated_in_genre_header_file(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first twenty rated Adventure movies written as a headed, quoted,
    tab-separated file (one file: the result is bounded by ``k``)."""
    out = run_dir(spark, "rated_in_genre_header_file")
    first = materialize(au.first_by_id(_rated(spark, tables_dir), k), out + "/result")
    header_csv_sink(first.orderBy("movie_id").coalesce(1), out + "/file", header=RATED_HEADER)
    return first.orderBy("movie_id")


TOP_RATED_MOVIES_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n, avg(rating::DOUBLE) AS mean_rating FROM ratings
           WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 50),
j AS (SELECT m.movie_id, m.title, s.n, s.mean_rating FROM movies m JOIN s USING (movie_id)
      WHERE list_contains(string_split(m.genres, '|'), 'Adventure'))
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n, mean_rating
FROM j ORDER BY mean_rating DESC, n DESC, movie_id LIMIT 20
"""


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated Adventure movies among those with at least 50 ratings."""
    return au.top_rated_movies(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


def page_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and approximate distinct visitors per page."""
    return au.page_visitors(_t(spark, tables_dir, "page_visits"))


def read_back_header_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by ``rated_in_genre_header_file`` (for inspection)."""
    return (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
        .select(F.col("movieId").cast("bigint"), "genres", F.col("rating").cast("int"), "title")
    )


SIMILAR_MOVIES_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4),
n AS (SELECT movie_id, count(*) AS n FROM l GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_both
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT p.*, n_both / (a.n + b.n - n_both) AS similarity
      FROM p JOIN n a ON p.movie_id = a.movie_id JOIN n b ON p.similar_id = b.movie_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_both DESC, similar_id) AS INTEGER) AS rank,
       similar_id, n_both, similarity
FROM s QUALIFY rank <= 10
"""


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every movie the ten movies most often liked by the same members."""
    return recommend.similar_movies(_t(spark, tables_dir, "ratings"))


def rating_prediction(spark: SparkSession, tables_dir: str, start: int = 1_400_000_000) -> DataFrame:
    """Predicted rating of every member and movie rated from ``start`` (epoch seconds) on,
    learned from earlier ratings alone.

    Saves the ten best unrated movies of every member (``suggestions``) and the error
    beside that of the movies' mean ratings (``errors``) in the run's folder.
    """
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "rating_prediction")
    rated = _t(spark, tables_dir, "ratings").where("rating is not null")
    earlier, later = rated.where(F.col("rated_at") < start), rated.where(F.col("rated_at") >= start)
    model = rt.learn_ratings(earlier, blocks=max(10, spark.sparkContext.defaultParallelism))
    model.movies = materialize(model.movies, out + "/movies")
    model.members = materialize(model.members, out + "/members")
    pairs = later.select("user_id", "movie_id").distinct()
    predicted = materialize(rt.predict_ratings(model, pairs), out + "/predicted")
    materialize(rt.prediction_errors(predicted, earlier, later), out + "/errors")
    materialize(rt.best_unrated(model, rated), out + "/suggestions")
    return predicted


def visit_sessions(spark: SparkSession, log_path: str) -> DataFrame:
    """Browsing sessions from tab-separated visit logs without a header. A field that
    doesn't convert is null and its row stays; visits without a member are then dropped."""
    visits = delimited_scan(spark, log_path, "user_id BIGINT, page STRING, visited_at TIMESTAMP_NTZ", sep="\t")
    return sessions.visit_sessions(visits)


VISITOR_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', visited_at)::DATE AS week FROM page_visits WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS first_week FROM w GROUP BY user_id),
r AS (SELECT first_week, (week - first_week) // 7 AS weeks_later, count(*) AS n FROM w JOIN f USING (user_id) GROUP BY ALL),
n AS (SELECT first_week, count(*) AS n_new, unnest(range((((SELECT max(week) FROM w) - first_week) // 7 + 1)::BIGINT)) AS weeks_later
      FROM f GROUP BY first_week)
SELECT first_week, weeks_later::INTEGER AS weeks_later, n_new, coalesce(n, 0) AS n_returned, coalesce(n, 0) / n_new AS share
FROM n LEFT JOIN r USING (first_week, weeks_later)
"""


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new visitors came back in the weeks after."""
    return au.visitor_retention(_t(spark, tables_dir, "page_visits"))

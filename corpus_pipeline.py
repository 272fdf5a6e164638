"""From raw documents to training tokens, in five stages.

Every stage works on all that the stage before it kept. Results are written between
the stages, so a stage that fails can start again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.decontaminate import drop_leaks
from aerolith.llm.jobs import piece_model_path
from aerolith.llm.language_id import UNKNOWN, identify_language, learn_languages
from aerolith.llm.line_dedup import drop_repeated_lines
from aerolith.llm.minhash import keep_one_per_group
from aerolith.llm.pieces import PieceModel, encode_pieces
from aerolith.llm.storage import Workspace
from aerolith.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in any language."""
    found = identify_language(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that stand elsewhere already, and documents that had no others."""
    cleaned = drop_repeated_lines(docs, Workspace(spark, "pipeline_lines"))
    changed = cleaned.where("removed = 0 or text <> ''").withColumn(
        "n_chars", F.when(F.col("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    )
    return changed.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, Workspace(spark, "pipeline_near"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_pieces(docs, PieceModel(piece_model_path()))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_known_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokens."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir))
    return docs

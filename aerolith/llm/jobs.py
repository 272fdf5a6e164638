"""The preparation steps applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.decontaminate import find_leaks
from aerolith.llm.language_id import identify_language, learn_languages
from aerolith.llm.license_scan import find_licenses
from aerolith.llm.license_texts import LICENSE_TEXTS
from aerolith.llm.line_dedup import drop_repeated_lines
from aerolith.llm.minhash import group_near_duplicates
from aerolith.llm.pieces import PieceModel, encode_pieces
from aerolith.llm.sharding import assign_shards, text_bytes, write_shards
from aerolith.llm.storage import Workspace
from aerolith.llm.substring_dedup import drop_repeated_passages
from aerolith.llm.url_filter import judge_urls
from aerolith.llm.vector_dedup import link_vectors
from aerolith.session import read_table

SHARDS = 8
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def piece_model_path() -> str:
    """The vocabulary below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> Column:
    """A fixed third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with its next best segmentations."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), PieceModel(piece_model_path()))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents into shards of near equal bytes and list what each holds."""
    documents = read_table(spark, tables_dir, "documents")
    work = Workspace(spark, "shard_documents")
    sharded = assign_shards(documents, ["lang", "source", "n_chars"], SHARDS, work)
    return write_shards(sharded, f"{work.path}/shards").select(
        "doc_id", text_bytes().alias("size"), F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that stand elsewhere already."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"), Workspace(spark, "dedup_lines"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences among the documents and their lines."""
    known = spark.createDataFrame(LICENSE_TEXTS, "license string, text string")
    return find_licenses(read_table(spark, tables_dir, "documents"), known)


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked at a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), Workspace(spark, "link_embeddings"), 0.95)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of benchmark items in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every page by host rules and by trust along links."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, Workspace(spark, "filter_urls"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    documents = read_table(spark, tables_dir, "documents")
    return group_near_duplicates(documents, Workspace(spark, "group_documents")).select("doc_id", "group_id")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_languages(documents.where("doc_id is not null").where(~held_out()))
    return identify_language(documents.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def dedup_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages that occur earlier, and its digest."""
    documents = read_table(spark, tables_dir, "documents")
    left = drop_repeated_passages(documents, Workspace(spark, "dedup_passages"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

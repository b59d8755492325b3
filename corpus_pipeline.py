"""From raw documents to piece ids for training, in five stages.

Each stage takes what the one before kept, written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_benchmark, hit_words
from ledgerloom.llm.language_id import UNDETERMINED, identify_language
from ledgerloom.llm.line_dedup import drop_common_lines
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.piece_encoding import encode_pieces
from ledgerloom.plans.warehouse import write_version
from ledgerloom.session import state_path


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` numbered, so that none clashes with an operator's."""
    return docs.select(*(F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"column {i}") for i, c in enumerate(docs.columns)))


def _like(docs: DataFrame, rows: DataFrame, cut: bool = False) -> DataFrame:
    """Rows of :func:`_plain` with the names of ``docs`` again; ``n_chars`` is counted again if texts were cut."""
    def column(i: int, name: str) -> Column:
        if cut and name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType)
        return F.col(name if name in ("doc_id", "text") else f"column {i}")

    return rows.select(*(column(i, c).alias(c) for i, c in enumerate(docs.columns)))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, such as null texts and texts without letters."""
    texts = _plain(docs).withColumn("lang", F.col(f"column {docs.columns.index('lang')}"))
    return _like(docs, identify_language(texts, fold=(4, 2)).where(F.col("lang_pred") != UNDETERMINED))


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten documents or more hold, copies counted as one; every document stays."""
    return _like(docs, drop_common_lines(_plain(docs), copies_once=True), cut=True)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are judged one by one, whatever their ids: of repeated rows one stays, and of
    different texts under one id only those go that copy a kept one. Rows without an id
    come last in their group. Texts without words are no copies and stay.
    """
    # Written once, so that every later read finds the same row numbers.
    numbered = _plain(docs).withColumn("row number", F.monotonically_increasing_id())
    numbered = spark.read.parquet(write_version(numbered, state_path(spark, "corpus_pipeline", "numbered")))
    rows = numbered.select(F.col("row number").alias("row"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = near_duplicate_groups(numbered.select(F.col("row number").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = groups.join(rows, "row").groupBy("component_id").agg(F.min(F.struct("no_id", "doc_id", "row")).alias("first"))
    surplus = groups.join(first.select("first.row"), "row", "left_anti").select(F.col("row").alias("row number"))
    return _like(docs, numbered.join(surplus, "row number", "left_anti"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages; a document that is nothing else goes."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark(_plain(docs), benchmark, cut=True).where((F.size("spans") == 0) | (hit_words() < F.col("n_words")))
    return _like(docs, found, cut=True)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return encode_pieces(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", without_common_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_version(stage(spark, docs, sf_dir), state_path(spark, "corpus_pipeline", name)))
    return docs

"""From raw documents to packed training sequences.

Each stage reads all that the one before kept, as a stored table, and its decisions take effect: documents or lines that it
rejects are gone.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.blocks import stored_small_side
from parcelframe.llm.decontamination import find_contaminated
from parcelframe.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from parcelframe.llm.line_dedup import drop_repeated_lines
from parcelframe.llm.near_duplicates import join_similar
from parcelframe.llm.packing import pack_pieces, tokenize_pieces
from parcelframe.session import new_work_dir
from parcelframe.sources.files import read_table

#: A text whose best language is less likely than this is taken for none of the known ones.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, with ``lang`` set to it."""
    found = identify_languages(docs, fit_languages(docs))
    known = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that many share; those left without a word go."""
    kept = drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest id."""
    found = join_similar(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    return found.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = find_contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stored_small_side(leaks), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of every document with their place in sequences of the model's length."""
    pieces = tokenize_pieces(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"])
    return pack_pieces(pieces, docs.count())


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop shared lines", drop_shared_lines),
    ("drop near-duplicates", keep_one_of_similar),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "pipeline-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

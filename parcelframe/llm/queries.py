"""The corpus operators over whole tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.decontamination import find_contaminated
from parcelframe.llm.exact_dedup import ExactDeduplicator
from parcelframe.llm.language_id import fit_languages, identify_languages
from parcelframe.llm.line_dedup import drop_repeated_lines
from parcelframe.llm.lm_scoring import score_texts
from parcelframe.llm.near_duplicates import join_similar
from parcelframe.llm.packing import pack_pieces, tokenize_pieces
from parcelframe.llm.pii import KINDS, sanitise_texts
from parcelframe.llm.quality_outliers import apply_quality_rules
from parcelframe.llm.severity import fit_severity, score_severity
from parcelframe.llm.substring_dedup import drop_repeated_passages
from parcelframe.session import new_work_dir, table_path
from parcelframe.sources.files import read_table


def id_remainder(n: int) -> Column:
    """Remainder of the checksum of a document's id: fixed folds, whatever the order of rows. A null id counts as 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (id_remainder(7) == 2).alias("held_out"))
    return score_texts(docs.withColumn("learns", ~F.col("held_out")), "learns").drop("learns")


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents of four folds out of five."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.filter(id_remainder(5) != 0))
    return identify_languages(docs.select("doc_id", "text", (id_remainder(5) == 0).alias("held_out")), model).drop("text")


def drop_shared_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long lines that five or more documents share, as a digest."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's token pieces in training sequences, with a checksum of their ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = tokenize_pieces(docs, os.environ["TOKENIZER_DIR"])
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count())


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with one of a smaller id, and would lose."""
    cut = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.explode("passages").alias("passage")).select("doc_id", "passage.*")


def grade_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic at all."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    scored = score_severity(docs, model)
    return scored.select("doc_id", "expected_severity", "toxic_probability", (F.col("toxic_probability") >= 0.5).alias("toxic"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, and of terms that disclose it."""
    spans = sanitise_texts(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(which: str) -> Column:
        return F.expr(f"array_join(transform(filter(spans, s -> {which}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(listed("s.kind <> 'term'").cast("binary"), 256).alias("base_sha256"), listed("true").alias("spans"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many documents it is similar to."""
    return join_similar(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all equal ones; the documents are taken in as a stream of files."""
    copies = ExactDeduplicator(spark, f"{table_path(folder, 'documents')}*", new_work_dir(spark, "exact-dedup"))
    copies.add_arrived()
    return copies.documents().select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

"""Corpus queries: each applies one operator to whole tables of a data folder
and returns its result with a few digest columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontaminate import contaminated, contamination
from .html_text import extract_main_text
from .mixing import mixing_plan
from .order_minhash import near_duplicate_classes
from .quality_model import quality_scores
from .quality_rules import quality_verdicts
from .rotated_codes import nearest
from .suffix_dedup import cut_repeats
from .token_counts import token_counts
from .toxicity import toxicity_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    return F.crc32(F.col(column).cast("string")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                             learn_from=_fold("doc_id", 5) != 0)
    return scores.select(F.col("id").alias("doc_id"), (_fold("id", 5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                            learn_from=_fold("doc_id", 3) != 1)
    return scores.select(F.col("id").alias("doc_id"), (_fold("id", 3) == 1).alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    verdicts = quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return verdicts.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "base_failed", "kept", "stratum", "rejected_by")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document, by a byte-level vocabulary in ``TOKENIZER_DIR`` unless a path is given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(_table(spark, folder, "documents"), tokenizer)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
                        "longest", "longest_at", "longest_item")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(pages, "page", "html").select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    classes = near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document."""
    plan = mixing_plan(_table(spark, folder, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of earlier ones."""
    cut = cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")

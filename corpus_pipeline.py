"""From raw documents to a training mix, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm.decontaminate import without_benchmark
from tripfold.llm.mixing import mixed
from tripfold.llm.order_minhash import drop_near_duplicates
from tripfold.llm.staging import stage
from tripfold.llm.suffix_dedup import without_repeats
from tripfold.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks."""
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs

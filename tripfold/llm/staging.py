"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import secrets
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local one only where none is set."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = tempfile.mkdtemp(prefix="tripfold-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps scan the written table, so several of them can use a costly
    result, and a lost executor only repeats reads of shared files.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`stage`, but bucketed by ``key``, so that later joins on it
    do not shuffle this table."""
    spark = df.sparkSession
    name = f"bucketed_{secrets.token_hex(8)}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.bucketBy(buckets, key).option("path", f"{shared_folder(spark)}/{name}").option("compression", "zstd")
     .format("parquet").saveAsTable(name))
    table = spark.table(name)
    table.schema  # resolved: the files stay readable when the catalogue entry goes
    spark.sql(f"DROP TABLE {name}")
    return table

"""Named tables, Parquet files and the write steps every job shares.

All writes go through Spark's committers: a job's output files only become
visible when the job commits, so a stopped write never leaves a table that
looks complete.  Tables are always written by column name.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def source_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (works for any Hadoop FS)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def register_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Expose ``<data_dir>/<name>.parquet`` as table ``name`` and
    read it by name."""
    spark.read.parquet(source_path(data_dir, name)).createOrReplaceTempView(name)
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """(column, Spark type name) of a table, in table order."""
    return [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]


def _free_path(spark: SparkSession, name: str, fresh: str) -> dict[str, str]:
    """Writer options for a table that is to be called ``name``: a folder of its
    own where another, which no table owns, is in the way."""
    database, _, table = name.replace("`", "").rpartition(".")
    folder = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    default, own = f"{folder}/{table.lower()}", None
    if spark.catalog.tableExists(name):
        own = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    taken = path_exists(spark, default) and not (own and own.data_type.rstrip("/") == default)
    return {"path": f"{folder}/{fresh}"} if taken else {}


def replace_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Drop and recreate ``name`` as an empty table of ``schema``."""
    options = _free_path(spark, name, f"table_{uuid.uuid4().hex[:12]}")
    spark.createDataFrame([], schema).write.mode("overwrite").options(**options).saveAsTable(name)


@dataclass(frozen=True)
class WriteReport:
    target: str
    source_rows: int | None
    added_rows: int
    final_rows: int


def append_rows(df: DataFrame, name: str) -> int:
    """Append ``df`` to table ``name`` by column name; returns rows written,
    counted while writing (no second pass over the input)."""
    obs = Observation(f"append_{name.replace('.', '_')}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").saveAsTable(name)
    return int(obs.get["rows"])


def create_table_as(df: DataFrame, name: str) -> int:
    """Materialise ``df`` as table ``name`` (replacing it); returns rows written.
    A write that was stopped before leaves nothing in the way."""
    return swap_in_table(df.sparkSession, df, name).added_rows


def write_parquet(df: DataFrame, path: str, compression: str = "zstd") -> int:
    """Write zstd Parquet (the folder is created; an empty result keeps its
    schema); returns rows written."""
    obs = Observation("write_parquet")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").option("compression", compression).parquet(path))
    return int(obs.get["rows"])


def write_trip_table(spark: SparkSession, trips: DataFrame, target: str,
                     source: DataFrame | None = None) -> WriteReport:
    """Replace ``target`` with a typed empty table, then write every trip in one
    job and report source, added and final row counts."""
    replace_table(spark, target, trips.schema)
    added = append_rows(trips, target)
    final = spark.table(target).count()
    src = source.count() if source is not None else None
    return WriteReport(target, src, added, final)


def restore_table(spark: SparkSession, target: str) -> None:
    """Put the previous version of ``target`` back if a swap stopped half-way."""
    if not spark.catalog.tableExists(target) and spark.catalog.tableExists(f"{target}__previous"):
        spark.sql(f"ALTER TABLE {target}__previous RENAME TO {target}")


def stage_table(df: DataFrame, target: str) -> tuple[str, int]:
    """Write ``df`` to a new table beside ``target``; returns its name and rows.
    Each run takes a name of its own, so leftovers of a stopped run are never in the way."""
    spark = df.sparkSession
    staged = f"{target.replace('`', '')}__staged_{uuid.uuid4().hex[:12]}"
    options = _free_path(spark, target, staged.rpartition(".")[2])
    obs = Observation(f"stage_{uuid.uuid4().hex[:12]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**options).saveAsTable(staged)
    return staged, int(obs.get["rows"])


def drop_previous(spark: SparkSession, target: str, wipe: bool = False) -> None:
    """Drop the replaced version of ``target``.  ``wipe`` empties its files first:
    a table with a folder of its own would leave them behind."""
    previous = f"{target}__previous"
    if wipe and spark.catalog.tableExists(previous):
        spark.createDataFrame([], spark.table(previous).schema).write.insertInto(previous, overwrite=True)
    spark.sql(f"DROP TABLE IF EXISTS {previous}")


def put_in_place(spark: SparkSession, staged: str, target: str, wipe: bool = False) -> None:
    """Let a whole new table take the place of ``target``, in two renames."""
    if spark.catalog.tableExists(target):
        drop_previous(spark, target, wipe)
        spark.sql(f"ALTER TABLE {target} RENAME TO {target}__previous")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {target}")
    drop_previous(spark, target, wipe)


def swap_in_table(spark: SparkSession, df: DataFrame, target: str) -> WriteReport:
    """Build ``df`` completely in a new table and only then put it in place of
    ``target``.  A run that stops before the renames leaves the old table; one
    that stops between them leaves it as ``<target>__previous``, which
    :func:`restore_table` and the next run put back."""
    restore_table(spark, target)
    staged, added = stage_table(df, target)
    put_in_place(spark, staged, target)
    return WriteReport(target, None, added, spark.table(target).count())


def source_file_name() -> Column:
    """Base name of the file a row was read from.  ``_metadata.file_name`` is
    percent-encoded; a literal ``+`` is protected before decoding."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))

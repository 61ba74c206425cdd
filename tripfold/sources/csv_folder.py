"""Load a folder of CSV files, one table per file.

The report tells each file's outcome, the reason of a failure and the columns
of every table created.  The folder is listed through the Hadoop file system API (so it works on any
cluster file system); each file is read by Spark's CSV reader in parallel.
Only the per-file outcome rows reach the driver.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tripfold.layout import BOOKINGS
from tripfold.sources.catalog import describe_table, source_file_name

REPORT = StructType([StructField("file_name", StringType()), StructField("table_name", StringType()),
                     StructField("status", StringType()), StructField("rows", LongType()),
                     StructField("columns", IntegerType()), StructField("reason", StringType()),
                     StructField("fields", ArrayType(StructType([StructField("name", StringType()),
                                                                 StructField("type", StringType())])))])


def table_name_for(file_name: str) -> str:
    """File name without its last extension; characters outside ASCII
    letters, digits and ``_`` become ``_``; ``_`` is prefixed to a leading digit."""
    stem = file_name.rsplit(".", 1)[0] if "." in file_name else file_name
    name = re.sub(r"[^A-Za-z0-9_]", "_", stem)
    return "_" + name if name[:1].isdigit() else name


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Base names of the files in ``folder`` ending in ``suffix``, in
    code-point order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isFile()]
    return sorted(n for n in names if n.endswith(suffix))


def glob_escape(path: str) -> str:
    """Escape Hadoop glob characters so a file name is read literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def header_line(spark: SparkSession, path: str) -> str | None:
    row = spark.read.text(glob_escape(path)).first()
    return None if row is None else row[0]


def header_fields(header: str | None) -> list[str]:
    """The fields of a header line as written, without enclosing quotes."""
    return next(csv.reader([header], delimiter=delimiter_for(header)), []) if header else []


def delimiter_for(header: str | None) -> str:
    return ";" if header and ";" in header else ","


def read_csv_file(spark: SparkSession, path: str, sep: str, schema: StructType | None = None,
                  infer_schema: bool = False) -> DataFrame:
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
                   .option("escape", '"').option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(glob_escape(path))


def ingest_csv_folder(spark: SparkSession, folder: str, database: str,
                      infer_schema: bool = True) -> DataFrame:
    """Create ``database.<table_name_for(file)>`` for every ``*.csv`` file and
    return one report row per file.  A name that already exists fails that
    file and loading continues; an empty folder gives an empty report."""
    rows = []
    for name in list_files(spark, folder, ".csv"):
        table = table_name_for(name)
        full = f"{database}.`{table}`"
        if spark.catalog.tableExists(f"{database}.`{table}`"):
            rows.append((name, table, "failed", None, None, f"table {table} exists already", None))
            continue
        path = f"{folder.rstrip('/')}/{name}"
        try:
            header = header_line(spark, path)
            df = read_csv_file(spark, path, delimiter_for(header), infer_schema=infer_schema)
            df.write.mode("errorifexists").saveAsTable(full)
            columns = describe_table(spark, full)
            fields = [(field, kind) for field, (_, kind) in zip(header_fields(header), columns)]
            rows.append((name, table, "created", spark.table(full).count(), len(columns), None, fields))
        except Exception as error:  # a broken file is reported and loading continues
            rows.append((name, table, "failed", None, None, f"{type(error).__name__}: {error}", None))
    return spark.createDataFrame(rows, REPORT)


def ingested_columns(report: DataFrame) -> DataFrame:
    """One row per column of every table that a folder load created: its place
    in the file's header, the header field as written and the table's type."""
    return report.where("status = 'created'").select("table_name", F.posexplode("fields").alias("at", "field")).select(
        "table_name", (F.col("at") + 1).alias("position"), F.col("field.name").alias("column_name"), F.col("field.type").alias("type"))


def read_booking_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.csv`` files of ``folder`` as one bookings source: the declared
    28 text columns (leading zeros kept), header skipped, delimiter per file,
    plus ``file_name``.  Files sharing a delimiter are read by one reader."""
    schema = StructType([StructField(c, StringType()) for c in BOOKINGS.columns])
    by_sep: dict[str, list[str]] = {}
    for name in list_files(spark, folder, ".csv"):
        path = f"{folder.rstrip('/')}/{name}"
        by_sep.setdefault(delimiter_for(header_line(spark, path)), []).append(glob_escape(path))
    out = spark.createDataFrame([], StructType([*schema.fields, StructField("file_name", StringType())]))
    for sep, paths in sorted(by_sep.items()):
        part = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
                     .option("escape", '"').schema(schema).csv(paths)
                     .withColumn("file_name", source_file_name()))
        out = out.unionByName(part)
    return out

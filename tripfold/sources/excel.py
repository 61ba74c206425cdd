"""Combine the first sheet of every ``.xlsx`` workbook in a folder.

Spark has no Excel source, so each workbook is read as one binary file and
decoded inside its task (``mapInPandas``) with the standard library's zip and
XML modules: shared and inline strings, sparse cells, every value as text.
A workbook is decoded once, and its rows leave the task whole, aligned by column
name, so nothing is shuffled.  Only the distinct column names (a handful) reach
the driver, and only if the caller does not name the columns.
"""

from __future__ import annotations

import io
import sys
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripfold.sources.csv_folder import list_files
from pyspark import cloudpickle

# The per-file decoder runs on executors; ship this module's code with the
# job instead of requiring the package to be importable there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
MAIN = f"{{{NS['m']}}}"
TEXT, RICH, INLINE, VALUE = f"{MAIN}t", f"{MAIN}r", f"{MAIN}is", f"{MAIN}v"

#: Rows that leave the decoder together.
ROWS_AT_ONCE = 5_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    """Plain and formatted text of a cell, without the phonetic hints beside it."""
    if len(node) == 1 and node[0].tag == TEXT:
        return node[0].text or ""
    plain = [t.text or "" for t in node.findall(TEXT)]
    return "".join(plain + [t.text or "" for run in node.findall(RICH) for t in run.findall(TEXT)])


def first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str]]:
    """(row_no, col_no, text) of the non-empty cells of the first sheet, row by row, plus
    a (row_no, 0, None) marker per row so rows without any value survive."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", NS)
        rid = sheet.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS)
                      if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        root = ET.fromstring(zf.read(path))
        numbered = [(int(row.get("r", r_i)), row) for r_i, row in enumerate(root.iterfind("m:sheetData/m:row", NS), start=1)]
        for row_no, row in sorted(numbered, key=lambda one: one[0]):
            yield row_no, 0, None
            for c_i, cell in enumerate(row.findall(f"{MAIN}c"), start=1):
                ref = cell.get("r")
                col_no = _column_index(ref) if ref else c_i
                kind = cell.get("t")
                if kind == "inlineStr":
                    node = cell.find(INLINE)
                    value = _text(node) if node is not None else None
                else:
                    v = cell.find(VALUE)
                    value = None if v is None else v.text
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                if value is not None and value != "":
                    yield row_no, col_no, value


def _aligned_rows(content: bytes, columns: list[str]) -> Iterator[list[str | None]]:
    """Rows after the first one, by column name; of several texts for one name the greatest is kept."""
    places: dict[int, list[int]] = {}
    for row_no, cells in groupby(first_sheet_cells(content), key=lambda cell: cell[0]):
        if row_no <= 1:
            for _, col_no, name in cells:
                places.setdefault(col_no, []).extend(at for at, column in enumerate(columns) if column == name)
            continue
        row: list[str | None] = [None] * len(columns)
        for _, col_no, value in cells:
            for at in places.get(col_no, ()):
                if row[at] is None or value > row[at]:
                    row[at] = value
        yield row


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            first = ((col_no, value) for row_no, col_no, value in first_sheet_cells(bytes(content)) if row_no == 1 and col_no)
            yield pd.DataFrame([(posixpath.basename(path), *cell) for cell in first], columns=["source_file", "col_no", "column"])


def _rows(batches: Iterator[pd.DataFrame], columns: list[str], names: list[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _aligned_rows(bytes(content), columns)
            while part := list(islice(rows, ROWS_AT_ONCE)):
                yield pd.DataFrame(part, columns=names, dtype=object).assign(source_file=posixpath.basename(path))


def _workbooks(spark: SparkSession, folder: str) -> DataFrame:
    if not list_files(spark, folder, ".xlsx"):
        raise FileNotFoundError(f"no .xlsx workbook in {folder}")
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")


def read_excel_folder(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """All first sheets as one all-text table aligned by column name plus
    ``source_file``.  ``columns`` fixes the output columns (absent ones are
    NULL); by default every header seen, in order of first appearance."""
    books = _workbooks(spark, folder)
    if columns is None:
        headers = books.mapInPandas(_headers, "source_file string, col_no int, column string")
        firsts = (headers.groupBy("column").agg(F.min(F.struct("source_file", "col_no")).alias("o"))
                         .orderBy("o").collect())
        columns = [r["column"] for r in firsts if r["column"] != "source_file"]
    # Numbered until they are back in Spark, which takes any text as a name.
    names = [f"c{i}" for i in range(len(columns))]
    fields = StructType([StructField(name, StringType()) for name in (*names, "source_file")])
    return books.mapInPandas(partial(_rows, columns=columns, names=names), fields).toDF(*columns, "source_file")

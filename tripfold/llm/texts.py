"""Run a Python function on every text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows turned into Python objects at a time.
ROWS = 256


def per_text(docs: DataFrame, id_col: str, text_col: str, measure: Callable[[str | None], Sequence],
             fields: dict[str, str]) -> DataFrame:
    """Rows (id, *fields), one for each row of ``docs``.

    ``measure`` gets one whole text (or None) and returns the values of
    ``fields``, a mapping of column names to Spark types.  Other columns of
    ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    result = f"id {source.schema['id'].dataType.simpleString()}, {names}"
    schema = to_arrow_schema(source.sparkSession.createDataFrame([], result).schema)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                columns = zip(*(measure(text.as_py()) for text in part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0).cast(schema.field(0).type),
                                                  *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))],
                                                 schema=schema)

    return source.mapInArrow(measured, result)

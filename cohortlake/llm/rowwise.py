"""Appending columns computed from whole Arrow batches, and writing intermediate tables once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..sources.sinks import new_work_dir


def append_columns(
    rows: DataFrame,
    keep: list[str],
    inputs: list[Column],
    fields: list[StructField],
    compute: Callable[..., list[pa.Array]],
) -> DataFrame:
    """One output row per input row: struct ``row`` of the ``keep`` columns, then ``fields``.

    ``compute`` gets the ``inputs`` of a batch as Arrow arrays and returns one array per
    field.  Kept columns travel inside ``row``, so their names never clash with results.
    """
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)],
    )
    names = ["row", *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *compute(*batch.columns[1:])], names=names)

    return packed.mapInArrow(run, StructType([packed.schema["row"], *fields]))


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then start from files that every executor can read again, so a lost
    executor costs only its running tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

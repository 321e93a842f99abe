"""Numbering the rows of a whole table in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rowwise import write_once


def number_rows(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts from 0 in the given order.

    Rows are dealt to tasks by ranges of the order and counted there; the number of rows in
    earlier ranges, one figure per range, is added afterwards.
    """
    ranged = write_once(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "numbered-rows")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("range").count()
    before = counts.select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranged.withColumn("place", place).join(F.broadcast(before), "range").withColumn(name, F.col("before") + F.col("place") - 1).drop("range", "place", "before")

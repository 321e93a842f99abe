"""Scanning the raw tables.

A raw table is one Parquet dataset per table under a source folder, read under its
declared schema so that a drifted file fails instead of silently changing types.
``RawTables`` hands out lazy DataFrames; nothing is read until an action runs, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS, SOURCE_GROUPS


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table under its declared schema."""
    if table not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {table!r}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


def source_table_scan(spark: SparkSession, source_dir: str, group: str, table: str) -> DataFrame:
    """Read a raw table addressed by its source group and name."""
    if table not in SOURCE_GROUPS.get(group, ()):
        raise KeyError(f"table {table!r} is not in source group {group!r}")
    return read_raw(spark, source_dir, table)


class RawTables:
    """Lazy accessor for the raw tables of one source folder.

    ``RawTables(spark, path).members`` or ``raw["members"]`` returns the DataFrame.
    Tables can also be supplied directly (``overrides``), which is how tests and
    incremental batches feed rows that do not live in files.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.source_dir is None:
                raise KeyError(f"raw table {table!r} was not supplied")
            self._frames[table] = read_raw(self.spark, self.source_dir, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW_SCHEMAS:
            raise AttributeError(table)
        return self[table]

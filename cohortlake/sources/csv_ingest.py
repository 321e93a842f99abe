"""Loading the raw tables from header CSV files under their declared schemas.

Each table's CSV files are parsed with the declared ``StructType`` (nothing is
inferred) in ``FAILFAST`` mode, so one malformed field stops the job with an
error naming the table.  Parsing writes to a fresh work folder first and only a
fully parsed table is then stored as ``raw.<table>``, replacing the earlier one,
so a failed or interrupted load never publishes a partial table; a rerun
republishes whole tables.

CSV conventions: an empty unquoted field is null, a quoted empty field (``""``)
is the empty string, leading and trailing spaces and tabs are kept, timestamps
are zone-free ISO text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS, RAW_TABLES
from .sinks import new_work_dir, store_table

RAW_LAYER = "raw"

# Stand-in for a quoted empty field while parsing; mapped back to "" right after.
_EMPTY_MARK = "\u0000"


class CsvIngestError(RuntimeError):
    pass


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parse one table's CSV files under its declared schema (lazy)."""
    schema = RAW_SCHEMAS[table]
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def ingest_table(spark: SparkSession, csv_dir: str, table: str, root: str | None = None) -> DataFrame:
    """Parse ``<csv_dir>/<table>`` fully into a work folder, then store it as ``raw.<table>``."""
    work = new_work_dir(spark, f"csv-ingest/{table}")
    try:
        read_csv_table(spark, f"{csv_dir.rstrip('/')}/{table}", table).write.mode("errorifexists").parquet(work)
    except Exception as exc:
        raise CsvIngestError(f"raw table {table!r} could not be loaded from CSV: {exc}") from exc
    parsed = spark.read.schema(RAW_SCHEMAS[table]).parquet(work)
    return store_table(parsed, RAW_LAYER, table, root)


def ingest_csv_tables(spark: SparkSession, csv_dir: str, tables: tuple[str, ...] = RAW_TABLES, root: str | None = None) -> DataFrame:
    """Load every table from ``<csv_dir>/<table>/`` and report rows read per table."""
    counts = []
    for table in tables:
        stored = ingest_table(spark, csv_dir, table, root)
        counts.append((table, int(stored.count())))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint")

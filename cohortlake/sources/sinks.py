"""Publishing results: views for staged layers, stored tables for marts, one schema per layer.

A view is kept in the catalog as the text of its query, so other sessions read it by
name.  Views and tables carry their descriptions as comments.

Stored tables are external Parquet tables under the session's warehouse folder
(``spark.sql.warehouse.dir``), one database per layer.  Every store writes a new
version into a folder of its own and then points the table at it.  Readers of an
earlier version are not disturbed, and a failed write leaves that version in place.
Earlier versions are kept; a warehouse's own retention job may remove them.  Work folders that must survive a lost executor (checkpoints,
streaming progress) live under ``spark.checkpoint.dir``, the shared folder the
cluster names; only when the session sets none is a folder under the warehouse
used instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session; set on the context if missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session exposes no context; its checkpoint folder is the setting.
        return (configured or f"{warehouse_root(spark)}/_checkpoints").rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = (configured or f"{warehouse_root(spark)}/_checkpoints").rstrip("/")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _comment(value: str | None) -> str:
    return f" COMMENT {_text(value)}" if value else ""


def publish_view(
    spark: SparkSession, schema: str, name: str, query: str, source: str, comment: str | None = None, column_comments: Mapping[str, str] | None = None
) -> DataFrame:
    """Publish ``query`` as view ``schema.name``, replacing an earlier one; no rows move.

    ``source`` records where the view's rows come from, so that a later build can tell
    whether the published view belongs to the same source.
    """
    comments = column_comments or {}
    # Without a comment of its own, a column would show that of the column it comes from.
    columns = ", ".join(f"{_quote(c)} COMMENT {_text(comments.get(c, ''))}" for c in spark.sql(query).columns)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(schema)}.{_quote(name)} ({columns}){_comment(comment)} TBLPROPERTIES ('source' = {_text(source)}) AS {query}")
    return read_table(spark, schema, name)


def published_view(spark: SparkSession, schema: str, name: str, source: str) -> DataFrame | None:
    """The view ``schema.name`` if it was published from ``source``, else None."""
    if not table_exists(spark, schema, name):
        return None
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(schema)}.{_quote(name)}").collect()}
    return read_table(spark, schema, name) if properties.get("source") == source else None


def table_location(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{layer}/{name}"


def point_table(
    spark: SparkSession, layer: str, name: str, location: str, comment: str | None = None, column_comments: Mapping[str, str] | None = None
) -> DataFrame:
    """Make table ``layer.name`` show the Parquet files of ``location``; returns them."""
    written = spark.read.parquet(location)
    comments = column_comments or {}
    table = f"{_quote(layer)}.{_quote(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)}")
    if table_exists(spark, layer, name):
        described = [(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(f"{layer}.{name}")]
        if described != [(f.name, f.dataType.simpleString(), comments.get(f.name)) for f in written.schema]:
            spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}{_comment(comments.get(f.name))}" for f in written.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet{_comment(comment)} LOCATION {_text(location)}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(location)}")
    spark.catalog.refreshTable(table)
    return written


def store_table(
    df: DataFrame, layer: str, name: str, root: str | None = None, comment: str | None = None, column_comments: Mapping[str, str] | None = None
) -> DataFrame:
    """Store ``df`` as the new version of table ``layer.name``.

    The version is external Parquet in a new folder under ``<root>/<layer>/<name>``.
    Returns what was written, read from that folder, so that the result stays
    readable after later stores.
    """
    location = f"{table_location(df.sparkSession, layer, name, root)}/{uuid.uuid4().hex}"
    df.write.parquet(location)
    return point_table(df.sparkSession, layer, name, location, comment, column_comments)


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    return spark.table(f"{_quote(layer)}.{_quote(name)}")


def table_exists(spark: SparkSession, layer: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{_quote(layer)}.{_quote(name)}")

"""Building and testing the model graph.

* ``full_build``: publish the staged and intermediate views, store the five marts,
  then evaluate all declared rules and store the report.  Failing rules are
  reported and never stop the build.
* ``gated_build``: the same in dependency order, but a model whose input failed
  its rules (or was skipped) is skipped, and a skipped mart keeps its earlier
  stored version.
* ``staging_layer_build`` / ``marts_layer_build``: one layer only.
* ``selected_model_build``: one model with everything it reads.
* ``model_catalog``: every built model with its columns and their descriptions.

Each layer is a schema of the catalog: views in ``staging`` and ``intermediate``,
tables in ``marts``.  A prefix gives a developer schemas of their own, such as
``dev_staging``; a build touches only schemas with its prefix.

Marts are stored with ``store_table`` (whole overwrite), so any rerun, also one
after a failure midway, leaves whole tables.  Row counts and rules are evaluated in
one pass over the published views or stored tables.  The summaries returned are a
handful of rows of metadata built on the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import quality_report, rules_for, check_model
from ..operators.staging import STAGING_SOURCES, email_funnel_query, staged_query
from ..operators.subscriptions import DEFAULT_AS_OF
from ..sources.raw import RawTables
from ..sources.sinks import publish_view, published_view, read_table, store_table
from .descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from .models import BUILD_ORDER, DEPENDENCIES, LAYERS, MODEL_LAYER, Models

MART_LAYER = "marts"
QUALITY_LAYER = "quality"


def build_model(models: Models, name: str, root: str | None = None, prefix: str = "") -> DataFrame:
    """Publish a staged or intermediate model as a view, or store a mart; return what readers see.

    The unified email log reads the staged views of the same prefix, which must be published before it.
    """
    described = {"comment": MODEL_DESCRIPTIONS.get(name), "column_comments": COLUMN_DESCRIPTIONS.get(name)}
    schema = prefix + MODEL_LAYER[name]
    if MODEL_LAYER[name] == "marts":
        built = store_table(models[name], schema, name, root, **described)
    else:
        source = models.raw.source_dir
        query = staged_query(source, name) if name in STAGING_SOURCES else email_funnel_query(f"`{prefix}staging`")
        built = publish_view(models.raw.spark, schema, name, query, source, **described)
    models.provide(name, built)
    return built


def with_dependencies(name: str) -> list[str]:
    """``name`` and every model it reads, directly or through others, in build order."""
    if name not in DEPENDENCIES:
        raise KeyError(f"unknown model {name!r}")
    needed = {name}.union(*[with_dependencies(d) for d in DEPENDENCIES[name]])
    return [m for m in BUILD_ORDER if m in needed]


def publish_model_view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Publish one staged or intermediate model, with the views it reads."""
    models = Models(RawTables(spark, source_dir))
    return [build_model(models, m) for m in with_dependencies(name)][-1]


def full_build(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Build every model, then the quality report; one row per model with its row count."""
    models = Models(RawTables(spark, source_dir), as_of)
    counts = [(name, MODEL_LAYER[name], build_model(models, name, root).count()) for name in BUILD_ORDER]
    store_table(quality_report(models), QUALITY_LAYER, "quality_report", root)
    return spark.createDataFrame(counts, "model string, layer string, row_count bigint")


def gated_build(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Build and test in dependency order, skipping models downstream of a failing or skipped model."""
    models = Models(RawTables(spark, source_dir), as_of)
    status: dict[str, str] = {}
    rows = []
    for name in BUILD_ORDER:
        if any(status[d] != "pass" for d in DEPENDENCIES[name]):
            status[name] = "skipped"
            rows.append((name, "skipped", None, None))
            continue
        row_count, failed = check_model(name, build_model(models, name, root))
        status[name] = "pass" if failed == 0 else "fail"
        rows.append((name, status[name], failed, row_count))
    return spark.createDataFrame(rows, "model string, status string, failed_rules bigint, row_count bigint")


def _layer_summary(spark: SparkSession, models: Models, names: tuple[str, ...], root: str | None) -> DataFrame:
    rows = []
    for name in names:
        row_count, failed = check_model(name, build_model(models, name, root))
        rows.append((name, row_count, len(rules_for(name)), failed))
    return spark.createDataFrame(rows, "model string, row_count bigint, rules bigint, failed_rules bigint")


def staging_layer_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish and test the twelve staged views only."""
    models = Models(RawTables(spark, source_dir))
    return _layer_summary(spark, models, LAYERS["staging"], root)


def marts_layer_build(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Rebuild and test the five marts over the staged views as they stand in the catalog.

    A staged or intermediate view already published from the same raw tables, by any
    session, is used as is; one that is missing is published first.
    """
    models = Models(RawTables(spark, source_dir), as_of)
    for name in LAYERS["staging"] + LAYERS["intermediate"]:
        view = published_view(spark, MODEL_LAYER[name], name, source_dir)
        if view is not None:
            models.provide(name, view)
        else:
            build_model(models, name)
    return _layer_summary(spark, models, LAYERS["marts"], root)


def selected_model_build(
    spark: SparkSession, source_dir: str, model: str, prefix: str = "", as_of: dt.date | str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Build and test ``model`` and every model it reads, in schemas whose names begin with ``prefix``.

    An empty prefix means production.  Failing rules are reported and stop nothing.
    """
    models = Models(RawTables(spark, source_dir), as_of)
    rows = []
    for name in with_dependencies(model):
        row_count, failed = check_model(name, build_model(models, name, root, prefix))
        rows.append((prefix + MODEL_LAYER[name], name, row_count, len(rules_for(name)), failed))
    return spark.createDataFrame(rows, "schema_name string, model string, row_count bigint, rules bigint, failed_rules bigint")


def describe_model(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """One row per column of a view or table: type, descriptions as the catalog holds them, and non-null rows."""
    columns = spark.catalog.listColumns(f"{schema}.{name}")
    counts = read_table(spark, schema, name).agg(*[F.count(F.col(c.name)).alias(c.name) for c in columns])
    described = [
        F.struct(
            F.lit(c.name).alias("column_name"),
            F.lit(c.dataType).alias("data_type"),
            F.lit(c.description or None).cast("string").alias("column_description"),
            F.col(c.name).alias("filled_rows"),
        )
        for c in columns
    ]
    about = F.lit(spark.catalog.getTable(f"{schema}.{name}").description).cast("string").alias("model_description")
    return counts.select(F.inline(F.array(*described))).select(
        F.lit(name).alias("model"), "column_name", "data_type", about, "column_description", "filled_rows"
    )


def model_catalog(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Build every model, then document it from what the catalog says about its view or table."""
    models = Models(RawTables(spark, source_dir), as_of)
    for name in BUILD_ORDER:
        build_model(models, name, root)
    return reduce(DataFrame.unionByName, [describe_model(spark, MODEL_LAYER[name], name) for name in BUILD_ORDER])

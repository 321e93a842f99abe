"""Views and tables that other sessions read by name, in schemas of their own per prefix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlake import jobs
from cohortlake.plans import build
from cohortlake.plans.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from cohortlake.plans.models import BUILD_ORDER, MODEL_LAYER, Models
from cohortlake.sources.raw import RawTables


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _relations(spark, schema):
    return {t.name for t in spark.catalog.listTables(schema)}


def test_another_session_reads_the_views_by_name(spark, odd_dir):
    jobs.int_email_funnel(spark, odd_dir)
    jobs.stg_users(spark, odd_dir)
    other = spark.newSession()
    models = Models(RawTables(other, odd_dir))
    assert _same(other.table("staging.stg_users"), models["stg_users"])
    assert _same(other.table("intermediate.int_email_funnel"), models["int_email_funnel"])


def test_a_build_touches_only_its_model_and_prefix(spark, sf_small, odd_dir):
    rows = {r.model: r for r in build.selected_model_build(spark, sf_small, "mart_email_engagement", "ann_").collect()}
    assert set(rows) == {"stg_users", "int_email_funnel", "mart_email_engagement", *build.DEPENDENCIES["int_email_funnel"]}
    assert _relations(spark, "ann_staging") == {m for m in rows if m.startswith("stg_")}
    assert (rows["int_email_funnel"].schema_name, rows["int_email_funnel"].rules) == ("ann_intermediate", 0)
    before = {name: spark.table(f"ann_{MODEL_LAYER[name]}.{name}").count() for name in rows}
    assert before == {name: r.row_count for name, r in rows.items()}
    build.selected_model_build(spark, odd_dir, "mart_email_engagement", "ben_")
    build.selected_model_build(spark, odd_dir, "mart_email_engagement")
    assert before == {name: spark.table(f"ann_{MODEL_LAYER[name]}.{name}").count() for name in rows}
    assert _same(spark.table("ben_marts.mart_email_engagement"), Models(RawTables(spark, odd_dir))["mart_email_engagement"])
    again = build.selected_model_build(spark, sf_small, "mart_email_engagement", "ann_")
    assert {r.model: r for r in again.collect()} == rows
    with pytest.raises(KeyError, match="unknown model"):
        build.selected_model_build(spark, sf_small, "mart_of_nothing")


def test_failed_rules_are_those_of_the_report(spark, odd_dir):
    failed = {r.model: r.n for r in jobs.quality_report(spark, odd_dir).where("not passed").groupBy("model").agg(F.count("*").alias("n")).collect()}
    for r in build.marts_layer_build(spark, odd_dir).unionByName(build.staging_layer_build(spark, odd_dir)).collect():
        assert r.failed_rules == failed.get(r.model, 0), r.model


def test_descriptions_are_kept_in_the_catalog(spark, odd_dir):
    rows = jobs.model_catalog(spark, odd_dir).collect()
    models = Models(RawTables(spark, odd_dir))
    assert [(r.model, r.column_name, r.data_type) for r in rows] == [(m, c, t) for m in BUILD_ORDER for c, t in models[m].dtypes]
    for r in rows:
        assert r.model_description == MODEL_DESCRIPTIONS.get(r.model)
        assert r.column_description == COLUMN_DESCRIPTIONS.get(r.model, {}).get(r.column_name)
    filled = {(r.model, r.column_name): r.filled_rows for r in rows}
    assert filled["mart_users", "last_campaign"] == models["mart_users"].where("last_campaign is not null").count()
    other = spark.newSession()
    assert other.catalog.getTable("marts.mart_users").description == MODEL_DESCRIPTIONS["mart_users"]
    comments = {c.name: c.description for c in other.catalog.listColumns("staging.stg_campaigns")}
    assert comments == COLUMN_DESCRIPTIONS["stg_campaigns"]
    assert all(set(COLUMN_DESCRIPTIONS[m]) <= set(models[m].columns) for m in COLUMN_DESCRIPTIONS)

"""Estimated counts within their stated error, gated build semantics, failures and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlake import jobs
from cohortlake.operators import staging
from cohortlake.plans.models import Models
from cohortlake.sources.raw import RawTables
from cohortlake.sources.schemas import RAW_SCHEMAS


def _within_bounds(pairs):
    """pairs of (estimate, exact): 95% within 5% + 1, all within 15% + 1, zero exactly when zero."""
    assert pairs
    near = sum(1 for e, d in pairs if abs(e - d) <= 0.05 * d + 1)
    assert near >= 0.95 * len(pairs)
    assert all(abs(e - d) <= 0.15 * d + 1 for e, d in pairs)
    assert all((e == 0) == (d == 0) for e, d in pairs)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_distinct_counts(spark, request, which):
    source = request.getfixturevalue(which)
    m = Models(RawTables(spark, source))
    v = m["stg_visits"]
    exact = v.groupBy("webpages").agg(F.count_distinct("user_id").alias("d"), F.count(F.lit(1)).alias("n"))
    est = jobs.approx_page_unique_visitors(spark, source)
    rows = est.join(exact, est.webpages.eqNullSafe(exact.webpages)).collect()
    assert all(r.visits == r.n for r in rows)
    _within_bounds([(r.approx_unique_visitors, r.d) for r in rows])

    exact = v.where(F.col("visit_date").isNotNull()).groupBy(F.to_date("visit_date").alias("visit_day")).agg(
        F.count_distinct("user_id").alias("d")
    )
    rows = jobs.approx_daily_unique_visitors(spark, source).join(exact, "visit_day").collect()
    _within_bounds([(r.approx_unique_visitors, r.d) for r in rows])

    exact = (
        m["stg_conversions"].where(F.col("campaign_name").isNotNull())
        .groupBy(F.lower(F.trim("campaign_name")).alias("campaign_name"))
        .agg(F.count_distinct("user_id").alias("d"))
    )
    rows = jobs.approx_campaign_unique_converters(spark, source).join(exact, "campaign_name").collect()
    _within_bounds([(r.approx_unique_users, r.d) for r in rows])


def test_approx_quantiles_rank_bounds(spark, sf_small):
    m = Models(RawTables(spark, sf_small))
    values = sorted(
        r.days_to_conversion
        for r in m["mart_users"].where(F.col("days_to_conversion").isNotNull()).dropDuplicates(["user_id"]).collect()
    )
    row = jobs.approx_days_to_conversion_quantiles(spark, sf_small).first()
    n = len(values)
    assert row.n_users == n
    for p, v in ((50, row.p50_days), (90, row.p90_days), (99, row.p99_days)):
        assert v in values
        assert sum(1 for x in values if x < v) <= p * n / 100 + 0.01 * n
        assert sum(1 for x in values if x <= v) >= p * n / 100 - 0.01 * n


def test_gated_build_skips_downstream_of_failures(spark, sf_small):
    rows = {r.model: r for r in jobs.gated_build(spark, sf_small).collect()}
    assert len(rows) == 18
    deps = {
        "int_email_funnel": ["stg_email_sent", "stg_email_delivered", "stg_email_opened", "stg_email_clicked",
                             "stg_email_bounced", "stg_email_spam"],
        "mart_users": ["stg_users", "stg_conversions", "stg_visits"],
        "mart_subscription_funnel": ["stg_users", "stg_conversions"],
        "mart_email_engagement": ["stg_users", "int_email_funnel"],
        "mart_campaign_analytics": ["stg_campaigns", "stg_campaign_performance", "stg_conversions"],
        "mart_web_behavior": ["stg_users", "stg_visits", "stg_conversions"],
    }
    for model, reads in deps.items():
        blocked = any(rows[d].status != "pass" for d in reads)
        assert (rows[model].status == "skipped") == blocked, model
        if blocked:
            assert rows[model].failed_rules is None and rows[model].row_count is None
    for model in staging.STAGING_MODELS:
        assert rows[model].status in ("pass", "fail")


def test_overlong_user_id_fails_instead_of_truncating(spark):
    # a made-up member with a ten-character id
    row = ("1234567890", "a@mail.test", None, None, "SSO", False, 0, 1.0, None, None, None, None, None, None)
    members = spark.createDataFrame([row], RAW_SCHEMAS["members"])
    with pytest.raises(Exception, match="longer than 9"):
        staging.stg_users(members).collect()


def test_repartitioning_changes_no_mart(spark, sf_small):
    raw = RawTables(spark, sf_small)
    shuffled = RawTables(spark, overrides={t: raw[t].repartition(7) for t in RAW_SCHEMAS})
    for name in ("mart_users", "mart_web_behavior", "mart_campaign_analytics"):
        a = Models(raw)[name]
        b = Models(shuffled)[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_marts_have_one_row_per_staged_user_row(spark, odd_dir):
    m = Models(RawTables(spark, odd_dir))
    n = m["stg_users"].count()
    for name in ("mart_users", "mart_subscription_funnel", "mart_web_behavior"):
        assert m[name].count() == n, name
    funnel = m["int_email_funnel"].count()
    assert funnel == sum(m[s].count() for s in staging.EMAIL_MODELS)
    bad = m["mart_users"].where(F.col("paid_conversions") + F.col("organic_conversions") > F.col("total_conversions"))
    assert bad.count() == 0


@pytest.mark.parametrize(
    "name", ["mart_users", "mart_subscription_funnel", "mart_email_engagement", "mart_campaign_analytics", "mart_web_behavior"]
)
def test_mart_plans_stay_in_the_jvm(spark, sf_small, name):
    plan = Models(RawTables(spark, sf_small))[name]._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plan contains {forbidden}"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(Models(RawTables(spark, sf_small))["stg_users"])
    # the plan text abbreviates long lists, so check the leading pushed predicates
    assert "PushedFilters: [IsNotNull(user_bot), IsNotNull(internal_user), Not(EqualTo(user_bot,true))" in plan


def test_scans_read_only_the_columns_a_mart_needs(spark, sf_small):
    plan = _plan(Models(RawTables(spark, sf_small))["mart_campaign_analytics"])
    assert "ReadSchema: struct<user_id:string,campaign_name:string>" in plan
    assert "conversion_type" not in plan and "year_month_day:date,impressions" in plan

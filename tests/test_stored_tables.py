"""Replacing stored tables under their readers, and joins with a user who holds half of all rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlake.functions.expressions import USER_PARTS, deal_busy_users, join_per_user
from cohortlake.operators.campaigns import campaign_return_on_spend
from cohortlake.operators.graph import connected_components
from cohortlake.plans.models import Models
from cohortlake.sources.raw import RawTables
from cohortlake.sources.sinks import read_table, store_table


def test_an_earlier_result_stays_readable_and_a_failed_write_changes_nothing(spark):
    first = store_table(spark.range(3), "stored_tables_test", "numbers")
    store_table(spark.range(5), "stored_tables_test", "numbers")
    assert first.count() == 3
    assert read_table(spark, "stored_tables_test", "numbers").count() == 5
    with pytest.raises(Exception, match="made up"):
        store_table(spark.range(9).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id")), "stored_tables_test", "numbers")
    assert read_table(spark, "stored_tables_test", "numbers").count() == 5
    store_table(spark.range(2).select(F.col("id").cast("string").alias("name")), "stored_tables_test", "numbers")
    assert read_table(spark, "stored_tables_test", "numbers").columns == ["name"]


def test_events_of_one_user_are_dealt_over_several_tasks(spark):
    events = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.lit("crawler")).otherwise(F.col("id").cast("string")).alias("user_id"), "id")
    users = events.select("user_id").distinct().withColumn("flag", F.length("user_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_per_user(events, users)
        per_task = joined.where("user_id = 'crawler'").groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in per_task) < 1500
        assert joined.count() == 4000
        assert sorted(joined.columns) == ["flag", "id", "user_id"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_rows_of_busy_users_are_repeated(spark):
    ids = F.when(F.col("id") < 2000, F.lit("crawler")).when(F.col("id") > 2000, F.col("id").cast("string"))
    events = spark.range(4000).select(ids.alias("user_id"), "id")
    users = events.select("user_id").distinct()
    dealt, repeated = deal_busy_users(events, users)
    assert repeated.count() == users.count() - 1 + USER_PARTS
    assert dealt.count() == 4000
    assert join_per_user(events, users, "left").count() == 4000
    assert join_per_user(events, users).count() == 3999


@pytest.mark.parametrize("name", ["mart_users", "mart_subscription_funnel", "mart_email_engagement"])
def test_rows_of_all_users_are_never_broadcast(spark, odd_dir, name):
    plan = Models(RawTables(spark, odd_dir))[name]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_a_chain_of_a_thousand_nodes_is_one_component(spark):
    chain = spark.range(999).select(F.col("id").alias("node"), (F.col("id") + 1).alias("other"))
    more = spark.createDataFrame([(5000, 5001), (7000, 7000), (None, 3)], "node long, other long")
    found = {r.node: r.component for r in connected_components(chain.unionByName(more)).collect()}
    assert found == {**dict.fromkeys(range(1000), 0), 5000: 5000, 5001: 5000, 7000: 7000}


def test_paying_users_have_a_plan(spark):
    day = dt.date(2023, 1, 1)
    campaigns = spark.createDataFrame([("1", "spring")], "campaign_id string, campaign_name string")
    performance = spark.createDataFrame([("1", 100.0)], "campaign_id string, cost double")
    conversions = spark.createDataFrame([(u, "paid", "spring") for u in "abc"], "user_id string, conversion_type string, campaign_name string")
    users = spark.createDataFrame([("a", day, None), ("b", day, day), ("c", None, None)], "user_id string, subscr_3m_date date, subscr_12m_date date")
    row = campaign_return_on_spend(campaigns, performance, conversions, users, "10.00", "50.00").first()
    assert (row.paying_users, row.starts_3m, row.starts_12m, row.revenue, row.return_on_spend) == (2, 2, 1, 70.0, 0.7)

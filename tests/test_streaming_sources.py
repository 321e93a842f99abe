"""Streaming, CSV ingest and incremental jobs on inputs that the tests land themselves.

The odd tables (nulls, repeats, repeated keys) are written out by Spark as several
files per table, out of time order, and the jobs must end equal to the batch
results over the whole tables, also when the files arrive in two runs.
"""

from __future__ import annotations

import os
import tempfile
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import campaigns, email, staging, users, web
from cohortlake.plans.incremental import IncrementalUserMart
from cohortlake.plans.models import Models
from cohortlake.sources.csv_ingest import ingest_csv_tables
from cohortlake.sources.raw import RawTables, read_raw
from cohortlake.streaming import jobs as stream

N_PARTS = 3


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _part(df, part):
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(N_PARTS)) == part)


def _land(spark, source, tables, landing, parts=range(N_PARTS)):
    for table in tables:
        df = read_raw(spark, source, table)
        for part in parts:
            _part(df, part).coalesce(1).write.mode("append").parquet(f"{landing}/{table}")


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_email_counts_stream_equals_batch_across_two_runs(spark, odd_dir, work):
    tables = [t for t, _, _ in staging.EMAIL_MODELS.values()]
    _land(spark, odd_dir, tables, f"{work}/landing", parts=[0])
    stream.stream_email_engagement_counts(spark, f"{work}/landing", f"{work}/state")
    _land(spark, odd_dir, tables, f"{work}/landing", parts=[1, 2])
    got = stream.stream_email_engagement_counts(spark, f"{work}/landing", f"{work}/state")
    want = email.agg_email_pivot(Models(RawTables(spark, odd_dir))["int_email_funnel"]).withColumnRenamed(
        "emails", "email_campaign"
    )
    assert _bag(got, want.columns) == _bag(want)


def test_campaign_daily_stream_equals_batch(spark, odd_dir, work):
    _land(spark, odd_dir, ["ad_performance"], f"{work}/landing")
    got = stream.stream_campaign_daily_metrics(spark, f"{work}/landing", f"{work}/state")
    daily = campaigns.agg_campaign_daily(Models(RawTables(spark, odd_dir))["stg_campaign_performance"])
    want = daily.select(
        "campaign_id", "year_month_day", "daily_impressions", "daily_clicks",
        F.col("daily_cost_dec").cast("double").alias("daily_cost"), "rows",
    )
    assert _bag(got) == _bag(want)


def test_visit_summary_stream_equals_batch(spark, odd_dir, work):
    _land(spark, odd_dir, ["site_visits"], f"{work}/landing")
    got = stream.stream_visit_user_summary(spark, f"{work}/landing", f"{work}/state")
    want = web.agg_user_visit_summary(Models(RawTables(spark, odd_dir))["stg_visits"])
    assert _bag(got, want.columns) == _bag(want)


def test_visit_summary_counts_days_and_pages_without_repeating_rows(spark, work):
    visits = [("a", "2023-01-01 10:00:00", "/x"), ("a", "2023-01-01 11:00:00", "/y"), ("a", None, "/x"), (None, "2023-01-02 10:00:00", None), (None, "2023-01-04 10:00:00", "/x")]
    rows = spark.createDataFrame(visits, "user_id string, visit_date string, webpages string")
    rows.withColumn("visit_date", F.col("visit_date").cast("timestamp_ntz")).write.parquet(f"{work}/landing/site_visits")
    got = stream.stream_visit_user_summary(spark, f"{work}/landing", f"{work}/state")
    columns = ["user_id", "total_visits", "unique_visit_days", "unique_pages_visited", "days_between_first_last_visit"]
    assert _bag(got, columns) == Counter([("a", 3, 1, 2, 0), (None, 2, 2, 1, 2)])
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()


def test_all_files_that_landed_are_one_micro_batch(spark, odd_dir, work):
    for run in range(2):
        _land(spark, odd_dir, ["site_visits"], f"{work}/landing")
        got = stream.stream_hourly_page_traffic(spark, f"{work}/landing", f"{work}/state")
        batches = [f for f in os.listdir(f"{work}/state/hourly_page_traffic/log") if f.startswith("batch=")]
        assert len(batches) == run + 1
    timed = read_raw(spark, odd_dir, "site_visits").where("visit_date is not null").count()
    assert got.agg(F.sum("visits")).first()[0] == 2 * timed


def test_csv_round_trip_keeps_empty_strings_spaces_and_nulls(spark, work):
    # made-up rows: an empty name, padded and tabbed names, nulls and a microsecond time
    rows = [
        ("1", "", " Alpha\t"),
        ("2", None, "  "),
        ("3", "x", None),
    ]
    df = spark.createDataFrame(rows, "campaign_id string, campaign_name string, campaign_status string")
    df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{work}/csv/ad_campaigns")
    report = ingest_csv_tables(spark, f"{work}/csv", tables=("ad_campaigns",)).collect()
    assert [(r.table_name, r.rows_read) for r in report] == [("ad_campaigns", 3)]
    assert _bag(spark.table("raw.ad_campaigns")) == _bag(df)


def test_incremental_mart_equals_full_rebuild_with_replay(spark, odd_dir, work):
    frames = {t: read_raw(spark, odd_dir, t) for t in ("members", "web_conversions", "site_visits")}
    mart = IncrementalUserMart(spark, f"{work}/incremental")
    for b in range(N_PARTS):
        assert mart.apply(b, {t: _part(df, b) for t, df in frames.items()})
    assert not mart.apply(1, {t: _part(df, 1) for t, df in frames.items()})
    full = users.mart_users(
        staging.stg_users(frames["members"]),
        staging.stg_conversions(frames["web_conversions"]),
        staging.stg_visits(frames["site_visits"]),
    )
    assert _bag(mart.current()) == _bag(full)
    assert os.path.isdir(f"{work}/incremental")


def test_compacted_log_reads_the_same_as_the_full_log(spark, odd_dir, work):
    from cohortlake.streaming.state import UpsertLog

    _land(spark, odd_dir, ["ad_performance"], f"{work}/landing", parts=[0, 1])
    before = _bag(stream.stream_campaign_daily_metrics(spark, f"{work}/landing", f"{work}/state"))
    log = UpsertLog(f"{work}/state/campaign_daily_metrics/log", ["campaign_id", "year_month_day"])
    assert log.compact(spark) is not None
    compacted = log.latest(spark).select(
        "campaign_id", "year_month_day", "daily_impressions", "daily_clicks",
        F.col("cost_dec").cast("double").alias("daily_cost"), "rows",
    )
    assert _bag(compacted) == before
    _land(spark, odd_dir, ["ad_performance"], f"{work}/landing", parts=[2])
    after = stream.stream_campaign_daily_metrics(spark, f"{work}/landing", f"{work}/state")
    daily = campaigns.agg_campaign_daily(Models(RawTables(spark, odd_dir))["stg_campaign_performance"])
    want = daily.select(
        "campaign_id", "year_month_day", "daily_impressions", "daily_clicks",
        F.col("daily_cost_dec").cast("double").alias("daily_cost"), "rows",
    )
    assert _bag(after) == _bag(want)


def test_watermarked_hours_drop_rows_later_than_the_bound(spark, work):
    import datetime as dt
    import time

    from cohortlake.sources.schemas import RAW_SCHEMAS

    T = dt.datetime
    # made-up visits in three files.  Spark judges lateness against the watermark of the
    # previous micro-batch: after the second file the 10:00 hour is closed (watermark
    # 14:05 with a 2-hour bound), so the 10:15 visit of the third file is dropped.
    files = [
        [("1", T(2023, 1, 1, 10, 0), "/a"), ("2", T(2023, 1, 1, 10, 30), "/b"), ("3", T(2023, 1, 1, 13, 0), "/c")],
        [("5", T(2023, 1, 1, 16, 5), "/e")],
        [("4", T(2023, 1, 1, 10, 15), "/d")],
    ]
    landing = f"{work}/landing"
    for rows in files:
        spark.createDataFrame(rows, RAW_SCHEMAS["site_visits"]).coalesce(1).write.mode("append").parquet(f"{landing}/site_visits")
        time.sleep(1.1)  # files are picked up in modification-time order
    got = {r.hour_start: r.visits for r in stream.stream_hourly_traffic_watermarked(spark, landing, f"{work}/state").collect()}
    assert got == {T(2023, 1, 1, 10): 2, T(2023, 1, 1, 13): 1}


def test_event_tables_are_ingested_side_by_side(spark, work, monkeypatch):
    tables = ("email_bounces", "email_spam_reports")
    for table, time_column in zip(tables, ("bounced_email", "spam_email")):
        rows = spark.sql(f"select * from values ('a', 'Welcome', timestamp_ntz'2022-01-01 00:00:00'), (null, null, timestamp_ntz'2022-01-02 00:00:00') as v(user_id, emails, {time_column})")
        rows.write.parquet(f"{work}/landing/{table}")
    both_started = threading.Barrier(len(tables), timeout=60)
    run = stream.run_to_completion

    def run_together(*args):
        both_started.wait()
        return run(*args)

    monkeypatch.setattr(stream, "run_to_completion", run_together)
    got = stream.stream_raw_event_ingest(spark, f"{work}/landing", f"{work}/state", tables)
    assert _bag(got) == Counter({(table, 2, 1, 1): 1 for table in tables})
    reasons = spark.read.parquet(f"{work}/state/raw_event_ingest/email_bounces/quarantine").select("reasons").collect()
    assert [r.reasons for r in reasons] == [["null_emails", "null_user_id"]]

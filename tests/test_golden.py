"""A hand-worked case: eight made-up users and their events, with the expected mart values.

All rows are invented for the test.  Evaluation date 2023-03-31.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlake.functions.expressions import percentage
from cohortlake.operators import audits, email, quality, subscriptions, web
from cohortlake.plans.models import Models
from cohortlake.sources.raw import RawTables
from cohortlake.sources.schemas import RAW_SCHEMAS

D = dt.date
T = dt.datetime


def _user(uid, bot, internal, signup, trial=None, m3=None, m12=None):
    return (uid, f"u{uid}@mail.test", 5550000000 + int(uid), 30, "EMAIL", bot, internal, 12.5, signup, signup.date(), trial, m3, m12, 1)


@pytest.fixture(scope="module")
def models(spark):
    users = [
        _user("1", False, 0, T(2023, 1, 1, 23, 30), T(2023, 1, 2, 0, 10), D(2023, 1, 9), D(2023, 4, 9)),
        _user("2", False, 0, T(2022, 12, 20, 10), T(2022, 12, 24, 10), D(2022, 12, 31)),
        _user("3", False, 0, T(2023, 3, 24, 8), T(2023, 3, 24, 9)),
        _user("4", False, 0, T(2023, 3, 31, 12)),
        _user("5", False, 0, T(2020, 2, 1), None, None, D(2020, 2, 29)),
        _user("6", True, 0, T(2023, 1, 1)),
        _user("7", False, 1, T(2023, 1, 1)),
        _user("8", None, 0, T(2023, 1, 1)),
    ]
    visits = [
        ("1", T(2022, 12, 31, 23, 59), "/pricing"),
        ("1", T(2022, 12, 31, 23, 59), "/home"),
        ("1", T(2023, 1, 1, 23, 30), "/signup"),
        ("1", T(2023, 1, 2, 0, 1), "/home"),
        ("2", T(2022, 12, 22, 9), "/home,/courses"),
        ("6", T(2023, 1, 1), "/home"),
        ("9", T(2023, 1, 1), "/home"),
    ]
    conversions = [
        ("1", T(2023, 1, 2, 0, 5), "PAID", "Zeta", D(2023, 1, 2)),
        ("1", T(2023, 1, 5, 10), "paid", "Alpha", D(2023, 1, 5)),
        ("2", T(2022, 12, 20, 10), "Organic", None, D(2022, 12, 20)),
        ("3", T(2023, 3, 24, 8), "paid ", " Alpha ", D(2023, 3, 24)),
        ("6", T(2023, 1, 1), "paid", "alpha", D(2023, 1, 1)),
    ]
    campaigns = [("1", " Alpha ", "ACTIVE"), ("2", "Zeta", "active"), ("2", "Zeta", "inactive"), ("3", "idle", "inactive")]
    metrics = [
        ("1", D(2023, 1, 1), 200, 2, 10.004),
        ("1", D(2023, 1, 1), 100, 2, 0.104),
        ("1", D(2023, 1, 2), 0, 0, 6.00),
        ("2", D(2023, 1, 1), 160, 23, 4.60),
        ("9", D(2023, 1, 1), 10, 1, 1.00),
    ]
    later = T(2023, 1, 5)
    sends = [("1", " Welcome ", T(2023, 1, d)) for d in (2, 3, 4)] + [("6", "promo", later)]
    tables = {
        "members": users,
        "site_visits": visits,
        "web_conversions": conversions,
        "email_sends": sends,
        "email_deliveries": [("1", " Welcome ", later)] * 2,
        "email_opens": [("1", " Welcome ", later)] * 3 + [("2", "promo", later)],
        "email_clicks": [("1", " Welcome ", later)],
        "email_bounces": [("1", " Welcome ", later)],
        "email_spam_reports": [("1", " Welcome ", later)],
        "ad_campaigns": campaigns,
        "ad_performance": metrics,
        "ad_costs": metrics,
    }
    frames = {t: spark.createDataFrame(rows, RAW_SCHEMAS[t]) for t, rows in tables.items()}
    return Models(RawTables(spark, overrides=frames), as_of=D(2023, 3, 31))


def _by_user(df, cols):
    return {r.user_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_user_profile(models):
    got = _by_user(
        models["mart_users"],
        ["total_conversions", "paid_conversions", "organic_conversions", "last_campaign", "acquisition_type",
         "days_to_conversion", "total_visits", "days_active"],
    )
    assert got == {
        "1": (2, 2, 0, "zeta", "paid", 1, 4, 2),
        "2": (1, 0, 1, None, "organic", 0, 1, 0),
        "3": (1, 0, 0, " alpha ", "organic", 0, 0, None),
        "4": (0, 0, 0, None, "organic", None, 0, None),
        "5": (0, 0, 0, None, "organic", None, 0, None),
    }


def test_subscription_funnel_and_status_next_day(models):
    cols = ["days_signup_to_trial", "days_trial_to_3m", "days_signup_to_3m", "days_3m_to_12m", "days_signup_to_12m",
            "first_paid_campaign", "acquisition_type", "funnel_stage", "subscription_status"]
    got = _by_user(models["mart_subscription_funnel"], cols)
    assert got == {
        "1": (1, 7, 8, 90, 98, "alpha", "paid", "4_yearly", "active_yearly"),
        "2": (4, 7, 11, None, None, None, "organic", "3_monthly", "active_monthly"),
        "3": (0, None, None, None, None, None, "unknown", "2_trial", "active_trial"),
        "4": (None, None, None, None, None, None, "unknown", "1_signup", "churned"),
        "5": (None, None, None, None, 28, None, "unknown", "4_yearly", "churned"),
    }
    later = Models(models.raw, as_of=D(2023, 4, 1))
    status = _by_user(later["mart_subscription_funnel"], ["subscription_status"])
    assert status["2"] == ("churned",) and status["3"] == ("churned",) and status["1"] == ("active_yearly",)


def test_email_engagement(models):
    rows = {(r.user_id, r.email_campaign): r for r in models["mart_email_engagement"].collect()}
    assert set(rows) == {("1", "welcome"), ("2", "promo")}
    r = rows[("1", "welcome")]
    assert (r.total_sent, r.total_delivered, r.total_opened, r.total_clicked, r.total_bounced, r.total_spam) == (3, 2, 3, 1, 1, 1)
    assert (r.first_sent_date, r.last_sent_date) == (D(2023, 1, 2), D(2023, 1, 4))
    assert (r.delivery_rate, r.open_rate, r.click_to_open_rate, r.bounce_rate, r.spam_rate) == (66.67, 150.0, 33.33, 33.33, 33.33)
    r = rows[("2", "promo")]
    assert (r.total_sent, r.total_opened, r.first_sent_date, r.delivery_rate, r.open_rate) == (0, 1, None, 0.0, 0.0)


def test_campaign_analytics(models):
    got = sorted(
        (r.campaign_id, r.campaign_status, r.year_month_day, r.daily_impressions, r.daily_clicks, r.daily_cost,
         r.total_conversions, r.unique_users_converted, r.click_through_rate, r.cost_per_click, r.cost_per_conversion)
        for r in models["mart_campaign_analytics"].collect()
    )
    assert got == sorted([
        ("1", "active", D(2023, 1, 1), 300, 4, 10.10, 3, 3, 1.3333, 2.53, 3.37),
        ("1", "active", D(2023, 1, 2), 0, 0, 6.00, 3, 3, 0.0, 0.0, 2.00),
        ("2", "active", D(2023, 1, 1), 160, 23, 4.60, 1, 1, 14.375, 0.20, 4.60),
        ("2", "inactive", D(2023, 1, 1), 160, 23, 4.60, 1, 1, 14.375, 0.20, 4.60),
        ("3", "inactive", None, None, None, None, 0, 0, 0.0, 0.0, 0.0),
    ])


def test_web_behavior(models):
    cols = ["total_visits", "unique_visit_days", "unique_pages_visited", "days_between_first_last_visit",
            "visits_before_signup", "last_visit_before_signup", "first_visit_page", "days_first_visit_to_signup",
            "converted_to_trial"]
    got = _by_user(models["mart_web_behavior"], cols)
    assert got == {
        "1": (4, 3, 3, 2, 3, T(2023, 1, 1, 23, 30), "/home", 1, True),
        "2": (1, 1, 1, 0, 0, None, "/home,/courses", -2, True),
        "3": (None, None, None, None, 0, None, None, None, True),
        "4": (None, None, None, None, 0, None, None, None, False),
        "5": (None, None, None, None, 0, None, None, None, False),
    }


def test_webpage_metrics_over_the_fan_out(models):
    got = {r.webpages: tuple(r)[1:] for r in web.webpage_metrics(models["stg_visits"], models["stg_conversions"]).collect()}
    assert got == {
        "/home": (6, 3, 5, 83.33),
        "/pricing": (2, 1, 2, 100.0),
        "/signup": (2, 1, 2, 100.0),
        "/home,/courses": (1, 1, 1, 100.0),
    }
    flags = web.visit_conversion_flags(models["stg_visits"], models["stg_conversions"])
    assert flags.count() == 2 * 4 + 1 + 1 + 1


def test_quality_report_finds_the_five_planted_failures(models):
    report = quality.quality_report(models)
    assert report.count() == 103
    failed = {(r.model, r.column_name, r.rule) for r in report.where("not passed").collect()}
    assert failed == {
        ("stg_conversions", "conversion_type", "accepted_values"),
        ("mart_campaign_analytics", "year_month_day", "not_null"),
        ("mart_campaign_analytics", "daily_impressions", "not_null"),
        ("mart_campaign_analytics", "daily_clicks", "not_null"),
        ("mart_campaign_analytics", "daily_cost", "not_null"),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_event_counts_per_user_and_campaign(models):
    assert _rows(email.agg_email_pivot(models["int_email_funnel"])) == [
        ("1", "welcome", 3, 2, 3, 1, 1, 1, D(2023, 1, 2), D(2023, 1, 4)),
        ("2", "promo", 0, 0, 1, 0, 0, 0, None, None),
        ("6", "promo", 1, 0, 0, 0, 0, 0, D(2023, 1, 5), D(2023, 1, 5)),
    ]


def test_users_who_never_opened(models):
    counts = models["mart_email_engagement"].selectExpr("* except (total_opened)", "if(user_id = '1', 0L, total_opened) as total_opened")
    assert _rows(email.email_never_opened_users(counts)) == [("1", "welcome", 3, 2, D(2023, 1, 4))]
    assert _rows(email.email_never_opened_users(models["mart_email_engagement"])) == []


def test_first_visit_and_visits_before_signup(models):
    users, visits = models["stg_users"], models["stg_visits"]
    late = T(2022, 12, 31, 23, 59)
    assert _rows(web.window_first_visit(visits)) == [
        ("1", late, "/home"), ("2", T(2022, 12, 22, 9), "/home,/courses"), ("6", T(2023, 1, 1), "/home"), ("9", T(2023, 1, 1), "/home"),
    ]
    # a visit at the very moment of signup counts
    before = web.join_visits_before_signup(visits, users).select("user_id", "visit_date", "webpages")
    assert _rows(before) == [("1", late, "/home"), ("1", late, "/pricing"), ("1", T(2023, 1, 1, 23, 30), "/signup")]
    assert _rows(web.visits_before_signup(users, visits)) == [("1", 3, late, T(2023, 1, 1, 23, 30))]
    # a user row that is there twice doubles the pairs
    assert _rows(web.visits_before_signup(users.unionByName(users), visits)) == [("1", 6, late, T(2023, 1, 1, 23, 30))]


def test_visits_repeat_once_per_conversion(models):
    flags = web.visit_conversion_flags(models["stg_visits"], models["stg_conversions"])
    got = [(r.user_id, r.webpages, r.converted, r["count"]) for r in flags.groupBy("user_id", "webpages", "visit_date", "converted").count().collect()]
    assert sorted(got) == [
        ("1", "/home", True, 2), ("1", "/home", True, 2), ("1", "/pricing", True, 2), ("1", "/signup", True, 2),
        ("2", "/home,/courses", True, 1), ("6", "/home", True, 1), ("9", "/home", False, 1),
    ]


def test_landing_pages(models):
    got = {r.first_visit_page: tuple(r)[1:] for r in web.landing_page_trial_rates(models["mart_web_behavior"]).collect()}
    assert got == {"/home": (1, 1, 100.0, 1), "/home,/courses": (1, 1, 100.0, -2)}


def test_funnel_segments_and_durations(models):
    funnel = models["mart_subscription_funnel"]
    assert _rows(subscriptions.funnel_by_segment(funnel)) == [
        ("organic", "EMAIL", 1, 0, 0, 1, 0, 0.0), ("paid", "EMAIL", 1, 0, 0, 0, 1, 100.0), ("unknown", "EMAIL", 3, 1, 1, 0, 1, 33.33),
    ]
    assert _rows(subscriptions.funnel_duration_percentiles(funnel)) == [
        ("days_3m_to_12m", 1, 90, 90, 90, 90, 90, 90),
        ("days_signup_to_12m", 2, 28, 28, 28, 98, 98, 98),
        ("days_signup_to_3m", 2, 8, 8, 8, 11, 11, 11),
        ("days_signup_to_trial", 3, 0, 0, 1, 4, 4, 4),
        ("days_trial_to_3m", 2, 7, 7, 7, 7, 7, 7),
    ]


def test_combined_user_rows(models):
    assert _rows(audits.user_360(models)) == [
        ("1", "paid", "4_yearly", "active_yearly", 2, 4, "/home", 3, 1, 3, 3, 1, 150.0),
        ("2", "organic", "3_monthly", "active_monthly", 1, 1, "/home,/courses", 0, 1, 0, 1, 0, 0.0),
        ("3", "organic", "2_trial", "active_trial", 1, 0, None, 0, 0, 0, 0, 0, 0.0),
        ("4", "organic", "1_signup", "churned", 0, 0, None, 0, 0, 0, 0, 0, 0.0),
        ("5", "organic", "4_yearly", "churned", 0, 0, None, 0, 0, 0, 0, 0, 0.0),
    ]


def test_repeated_keys_and_unlisted_values(models):
    assert _rows(quality.dq_unique_keys(models)) == [("stg_campaigns", "campaign_id", "2", 2)]
    assert _rows(quality.dq_accepted_values_failures(models)) == [("stg_conversions", "conversion_type", "paid ", 1)]


def test_a_ratio_without_denominator_is_null_or_zero(spark):
    rows = spark.createDataFrame([(1, 3), (0, 0), (2, None)], "part long, whole long")
    got = rows.select(percentage("part", "whole", zero_when_undefined=False), percentage("part", "whole")).collect()
    assert [tuple(r) for r in got] == [(33.33, 33.33), (None, 0.0), (None, 0.0)]

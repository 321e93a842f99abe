"""Entry paths, page steps, retention, plan outcomes and campaign windows on worked-out rows.

All rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt

from cohortlake.operators import campaigns, journeys

D = dt.date
T = dt.datetime
USERS = "user_id string, signup_date timestamp_ntz, trial_date timestamp_ntz, subscr_3m_date date, subscr_12m_date date"
VISITS = "user_id string, visit_date timestamp_ntz, webpages string"
CONVERSIONS = "user_id string, signup_date timestamp_ntz, conversion_type string, campaign_name string, year_month_day date"


def _users(spark):
    rows = [
        ("1", T(2022, 11, 1), T(2022, 11, 2), D(2022, 11, 30), D(2023, 2, 28)),
        ("1", T(2022, 11, 1), T(2022, 11, 2), D(2022, 11, 30), D(2023, 2, 28)),
        ("2", T(2022, 11, 30, 23, 59), T(2022, 12, 1), D(2022, 11, 30), D(2023, 3, 1)),
        ("3", T(2022, 12, 1), T(2022, 12, 1), None, None),
        ("4", T(2022, 12, 1), None, D(2022, 12, 31), D(2023, 4, 1)),
    ]
    return spark.createDataFrame(rows, USERS)


def _visits(spark):
    rows = [
        ("1", T(2022, 11, 30), "/Home, /Courses/ ,,/home"),
        ("1", T(2022, 11, 30), "/Home, /Courses/ ,,/home"),
        ("1", T(2023, 1, 1), "/"),
        ("3", T(2022, 11, 30), None),
        ("4", T(2022, 12, 1), "/home"),
        ("9", T(2022, 12, 1), "/home,/"),
        (None, T(2022, 12, 1), "/home"),
    ]
    return spark.createDataFrame(rows, VISITS)


def _conversions(spark):
    rows = [
        ("1", T(2022, 11, 30, 23), "paid", " ads ", None),
        ("1", T(2022, 11, 30, 23), "paid", " ads ", None),
        ("2", T(2022, 12, 5), "organic", "ads", None),
        (None, T(2022, 12, 9), "paid", "ads", None),
        ("3", T(2022, 12, 17), "referral", "ads", None),
        ("3", T(2022, 11, 29), "referral", None, None),
    ]
    return spark.createDataFrame(rows, CONVERSIONS)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_trial_conversion_per_entry_path(spark):
    got = _rows(journeys.trial_conversion_by_channel_and_landing(_users(spark), _conversions(spark), _visits(spark)))
    assert got == {("paid", "/Home, /Courses/ ,,/home", 1, 1, 100.0), ("organic", None, 1, 1, 100.0), ("unknown", None, 1, 0, 0.0)}


def test_page_steps(spark):
    got = _rows(journeys.page_transitions(_users(spark), _visits(spark)))
    assert got == {("/home", "/courses", 2, 40.0), ("/courses", "/home", 2, 100.0), ("/home", None, 3, 60.0), ("/", None, 1, 100.0)}


def test_retention(spark):
    got = _rows(journeys.visit_retention_by_cohort(_users(spark), _visits(spark)))
    assert got == {(D(2022, 11, 1), 0, 2, 1, 50.0), (D(2022, 11, 1), 2, 2, 1, 50.0), (D(2022, 12, 1), 0, 2, 1, 50.0)}


def test_plan_outcomes_at_month_ends(spark):
    got = _rows(journeys.plan_expiry_outcomes(_users(spark), D(2023, 3, 31)))
    assert got == {(D(2023, 2, 1), 2, 1, 1, 0, 50.0), (D(2023, 3, 1), 1, 0, 0, 1, 0.0)}


def test_revenue_is_split_over_earlier_touches(spark):
    clicks = spark.createDataFrame([("1", "promo", T(2022, 11, 1)), ("1", None, T(2023, 1, 1))], "user_id string, emails string, clicked_email timestamp_ntz")
    got = {(r.channel, r.campaign): (r.purchases, round(r.revenue, 6)) for r in journeys.multi_touch_plan_revenue(_users(spark), _conversions(spark), clicks, "90", "300").collect()}
    assert got == {
        ("web", "ads"): (3, 60.0 + 150.0 + 300.0),
        ("email", "promo"): (2, 30.0 + 75.0),
        ("email", None): (1, 75.0),
        ("none", None): (3, 90.0 + 90.0 + 300.0),
    }


def test_conversions_within_the_window(spark):
    listed = spark.createDataFrame([("1", "ads", "active"), ("2", "ads", "active"), ("2", None, "active"), ("3", "idle", "active")], "campaign_id string, campaign_name string, campaign_status string")
    days = [("1", D(2022, 11, 30)), ("1", D(2022, 11, 30)), ("1", D(2022, 12, 2)), ("2", D(2022, 12, 10)), ("3", D(2022, 12, 1)), ("8", D(2022, 12, 1))]
    performance = spark.createDataFrame(days, "campaign_id string, year_month_day date")
    got = _rows(campaigns.campaign_attribution_windows(listed, performance, _conversions(spark)))
    assert got == {
        ("1", "ads", D(2022, 11, 30), 2, 1),
        ("1", "ads", D(2022, 12, 2), 2, 1),
        ("2", "ads", D(2022, 12, 10), 1, 1),
        ("3", "idle", D(2022, 12, 1), 0, 0),
    }


def test_far_off_campaign_days(spark):
    start = D(2023, 1, 1)
    rows = [("1", start + dt.timedelta(i), 10, 5, 1.0) for i in range(29)]
    rows[28] = ("1", rows[28][1], 10, 5, 1.01)  # no deviation before: any difference counts
    # Fourteen days each of 0 and 2: mean 1, variance 28 / 27.
    rows += [("2", start + dt.timedelta(i), 10, 2 * (i % 2), 3.0) for i in range(28)] + [("2", start + dt.timedelta(28), 10, 5, 3.0)]
    rows += [("3", start + dt.timedelta(i), 10, 2 * (i % 2), 3.0) for i in range(28)] + [("3", start + dt.timedelta(28), 10, 4, 3.0)]
    performance = spark.createDataFrame(rows, "campaign_id string, year_month_day date, impressions long, clicks long, cost double")
    got = {r.campaign_id: r for r in campaigns.campaign_spend_anomalies(performance).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"].cost_anomaly, got["1"].clicks_anomaly, got["1"].mean_cost, got["1"].sd_cost) == (True, False, 1.0, 0.0)
    assert (got["2"].cost_anomaly, got["2"].clicks_anomaly, got["2"].mean_clicks) == (False, True, 1.0)
    assert abs(got["2"].sd_clicks - (28 / 27) ** 0.5) < 1e-12

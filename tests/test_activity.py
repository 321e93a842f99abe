"""Activity over time against plain counts per day, on users made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import activity, web

D = dt.date
AS_OF = D(2023, 3, 31)
DAY = dt.timedelta(1)


def _add_months(day, months):
    month = day.month - 1 + months
    first = D(day.year + month // 12, month % 12 + 1, 1)
    last = (first + 31 * DAY).replace(day=1) - DAY
    return min(first + (day.day - 1) * DAY, last)


@pytest.fixture(scope="module")
def people():
    rng = random.Random(4)

    def maybe(first, span):
        return first + rng.randrange(span) * DAY if rng.random() < 0.6 else None

    rows = [(str(i), D(2022, 1, 1) + rng.randrange(460) * DAY) for i in range(60)]
    rows = [(u, s, maybe(s, 20), maybe(s, 60), maybe(s, 300)) for u, s in rows]
    return [*rows, ("edge", D(2022, 11, 30), D(2022, 11, 30), D(2022, 11, 30), None), ("edge2", D(2023, 3, 31), D(2023, 3, 31), D(2023, 4, 1), None)]


@pytest.fixture(scope="module")
def users(spark, people):
    def at(day):
        return day and dt.datetime(day.year, day.month, day.day, 23, 30)

    rows = [(u, at(s), at(t), m, y) for u, s, t, m, y in people]
    return spark.createDataFrame([*rows, rows[0]], "user_id string, signup_date timestamp_ntz, trial_date timestamp_ntz, subscr_3m_date date, subscr_12m_date date")


def _events(spark, people, column, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([p[0] for p in people] + ["stranger", None]), dt.datetime(2022, 6, 1, 12) + rng.choice([0, 60, 200]) * DAY + rng.randrange(50) * DAY) for _ in range(500)]
    return rows + rows[:20], spark.createDataFrame(rows + rows[:20], f"user_id string, {column} timestamp_ntz")


def test_rolling_users_equal_counts_of_every_window(spark, people, users):
    rows, visits = _events(spark, people, "visit_date", 1)
    active = {(u, at.date()) for u, at in rows if u in {p[0] for p in people}}
    first, last = min(d for _, d in active), max(d for _, d in active)
    want = set()
    for n in range((last - first).days + 1):
        day = first + n * DAY
        daily, weekly, monthly = (len({u for u, d in active if day - (w - 1) * DAY <= d <= day}) for w in (1, 7, 28))
        if monthly:
            want.add((day, daily, weekly, monthly))
    got = activity.rolling_active_users(users, visits).collect()
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)
    assert all(r.stickiness == pytest.approx(100 * r.daily_users / r.monthly_users, abs=0.0051) for r in got)
    assert activity.rolling_active_users(users, visits.limit(0)).collect() == []


def test_waiting_users_stay_at_risk(spark, people, users):
    conversions = spark.createDataFrame([(str(i), None, "paid", None) for i in range(0, 60, 2)], "user_id string, signup_date timestamp_ntz, conversion_type string, campaign_name string")
    leaving = {"paid": [], "unknown": []}
    for u, _, trial, *plans in people:
        bought = min((p for p in plans if p and p <= AS_OF), default=None)
        if trial and trial <= AS_OF and not (bought and bought < trial):
            leaving["paid" if u.isdigit() and int(u) % 2 == 0 else "unknown"].append((((bought or AS_OF) - trial).days, bool(bought)))
    want = {}
    for kind, left in leaving.items():
        share = 1.0
        for days in sorted({d for d, _ in left}):
            risk, bought = sum(d >= days for d, _ in left), sum(d == days and b for d, b in left)
            share *= 1 - bought / risk
            want[kind, days] = (risk, bought, sum(d == days and not b for d, b in left), pytest.approx(share))
    got = {(r.acquisition_type, r.days): tuple(r)[2:] for r in activity.trial_to_plan_curve(users, conversions, AS_OF).collect()}
    assert got == want


def test_engagement_counts_the_status_of_each_day(spark, people, users):
    def status(person, day):
        _, _, trial, monthly, yearly = person
        if yearly and yearly <= day <= _add_months(yearly, 12):
            return "active_yearly"
        if monthly and monthly <= day <= _add_months(monthly, 3):
            return "active_monthly"
        return "active_trial" if trial and trial <= day <= trial + 7 * DAY else "churned"

    events = [_events(spark, people, column, seed) for seed, column in enumerate(("visit_date", "open_email", "clicked_email"))]
    want = {s: [0, 0, 0, 0] for s in activity.STATUSES}
    for person in people:
        for n in range((AS_OF - person[1]).days + 1):
            want[status(person, person[1] + n * DAY)][0] += 1
        for kind, (rows, _) in enumerate(events, 1):
            for u, at in rows:
                if u == person[0] and person[1] <= at.date() <= AS_OF:
                    want[status(person, at.date())][kind] += 1
    got = {r.subscription_status: list(r)[1:5] for r in activity.engagement_by_subscription_status(users, *[e for _, e in events], AS_OF).collect()}
    assert got == want


def test_reactivations_do_not_read_the_pages(spark):
    # made-up visits of one user, 120 days apart
    days = [dt.datetime(2023, 1, 1), dt.datetime(2023, 5, 1)]
    visits = spark.createDataFrame([("a", day) for day in days], "user_id string, visit_date timestamp_ntz")
    unread = visits.withColumn("webpages", F.raise_error(F.concat(F.lit("read by "), "user_id")).cast("string"))
    row = web.user_reactivations(visits.select("user_id").distinct(), unread).first()
    assert (row.month, row.reactivations, row.avg_days_inactive) == (dt.date(2023, 5, 1), 1, 120.0)

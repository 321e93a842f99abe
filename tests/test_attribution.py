"""Campaign credit, payback and message rates on worked-out rows, all invented for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortlake.operators import attribution, email

D = dt.date
T = dt.datetime
USERS = "user_id string, signup_date timestamp_ntz, subscr_3m_date date, subscr_12m_date date"
CONVERSIONS = "user_id string, campaign_name string, signup_date timestamp_ntz"
CLICKS = "user_id string, emails string, clicked_email timestamp_ntz"


def test_credit_of_two_campaigns(spark):
    users = [("1", T(2022, 1, 1), D(2022, 1, 5), None), ("1", T(2022, 1, 1), D(2022, 1, 5), None), ("2", T(2022, 1, 1), None, None), ("3", T(2022, 1, 1), None, D(2022, 1, 5))]
    conversions = [("1", " Ads ", T(2022, 1, 1)), ("2", "ads", T(2022, 1, 1)), ("2", None, T(2022, 1, 1)), ("9", "ads", T(2022, 1, 1)), (None, "ads", T(2022, 1, 1))]
    clicks = [("1", "news", T(2022, 1, 5, 23)), ("1", "late", T(2022, 1, 6)), ("3", "news", T(2022, 1, 2))]
    got = attribution.campaign_removal_effect(spark.createDataFrame(users, USERS), spark.createDataFrame(conversions, CONVERSIONS), spark.createDataFrame(clicks, CLICKS))
    # Paths: ads, news, bought; ads, left; news, bought.  Without news nobody buys; without ads only the third user does.
    assert {(r.channel, r.campaign): (round(r.removal_effect, 9), round(r.credited_buyers, 9)) for r in got.collect()} == {("web", "ads"): (0.5, round(2 / 3, 9)), ("email", "news"): (1.0, round(4 / 3, 9))}
    nobody = attribution.campaign_removal_effect(spark.createDataFrame(users[2:3], USERS), spark.createDataFrame(conversions, CONVERSIONS), spark.createDataFrame([], CLICKS))
    assert [tuple(r) for r in nobody.collect()] == [("web", "ads", 0.0, 0.0)]
    assert attribution.campaign_removal_effect(spark.createDataFrame([], USERS), spark.createDataFrame([], CONVERSIONS), spark.createDataFrame([], CLICKS)).count() == 0


def test_removal_effects_equal_those_of_chains_without_the_campaign(spark):
    rng = random.Random(5)
    users = [(str(i), T(2022, 1, 1), D(2022, 6, 1) if rng.random() < 0.4 else None, None) for i in range(60)]
    paths = {u[0]: [rng.choice("abcd") for _ in range(rng.randint(0, 6))] for u in users}
    conversions = [(u, c, T(2022, 1, 1) + dt.timedelta(hours=k)) for u, path in paths.items() for k, c in enumerate(path)]
    got = attribution.campaign_removal_effect(spark.createDataFrame(users, USERS), spark.createDataFrame(conversions, CONVERSIONS), spark.createDataFrame([], CLICKS)).collect()

    chain: dict[str, list[str]] = {}
    for user in users:
        if path := paths[user[0]]:
            for a, b in zip(["start", *path], [*path, "bought" if user[2] else "left"], strict=True):
                chain.setdefault(a, []).append(b)

    def buying(removed=None):
        chance = dict.fromkeys([*chain, "left"], 0.0) | {"bought": 1.0}
        for _ in range(500):
            chance |= {s: 0.0 if s == removed else sum(chance[t] for t in following) / len(following) for s, following in chain.items()}
        return chance["start"]

    assert {r.campaign: r.removal_effect for r in got} == pytest.approx({c: 1 - buying(c) / buying() for c in "abcd"}, abs=1e-9)
    assert sum(r.credited_buyers for r in got) == pytest.approx(sum(1 for u in users if u[2] and paths[u[0]]))


def test_payback_of_a_month(spark):
    users = [("1", T(2023, 1, 31, 23), D(2022, 12, 1), D(2023, 3, 31)), ("1", T(2023, 1, 31, 23), D(2022, 12, 1), D(2023, 3, 31)), ("2", T(2023, 1, 1), None, D(2023, 4, 1)), ("3", T(2023, 3, 1), None, None), ("4", T(2023, 4, 1), None, None)]
    spend = spark.createDataFrame([(D(2023, 1, 1), 100.0), (D(2023, 1, 31), -20.0), (D(2023, 1, 31), None), (D(2023, 4, 1), 5.0)], "year_month_day date, cost double")
    got = {tuple(r) for r in attribution.cohort_payback(spark.createDataFrame(users, USERS), spend, D(2023, 3, 31), "40", "120").collect()}
    assert got == {
        (D(2023, 1, 1), 0, 2, 80.0, 40.0, 0.5),
        (D(2023, 1, 1), 1, 2, 80.0, 40.0, 0.5),
        (D(2023, 1, 1), 2, 2, 80.0, 160.0, 2.0),
        (D(2023, 3, 1), 0, 1, 0.0, 0.0, None),
    }


def test_events_belong_to_the_latest_message(spark):
    noon = T(2023, 1, 1, 12)
    hour = dt.timedelta(hours=1)
    rows = [("1", "promo", "sent", noon)] * 2 + [("1", "promo", "sent", noon + 2 * hour), ("1", "promo", "clicked", noon + 2 * hour), ("1", "promo", "opened", noon + hour)]
    rows += [("1", "promo", "opened", noon + hour), ("1", "promo", "spam", noon - hour), ("1", "promo", "spam", noon - hour), ("1", None, "sent", noon), ("1", None, "bounced", noon)]
    rows += [("9", "promo", "sent", noon), (None, "promo", "sent", noon), ("1", "lone", "opened", noon)]
    funnel = spark.createDataFrame(rows, "user_id string, emails string, email_status string, event_timestamp timestamp_ntz")
    got = {tuple(r) for r in email.email_message_funnel(spark.createDataFrame([("1",), ("1",)], "user_id string"), funnel).collect()}
    assert got == {
        ("promo", 2, 2, 2, 1, 0, 0, 2, 100.0, 100.0, 50.0, 0.0, 0.0),
        (None, 1, 0, 0, 0, 1, 0, 0, 0.0, 0.0, 0.0, 100.0, 0.0),
        ("lone", 0, 0, 0, 0, 0, 0, 1, 0.0, 0.0, 0.0, 0.0, 0.0),
    }

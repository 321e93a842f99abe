"""Subscription funnel: signup -> 7-day trial -> 3-month plan -> 12-month plan.

``mart_subscription_funnel`` gives, per staged user, the day gaps between
milestones, the acquisition channel, the furthest stage reached and the status at
a date.  The two per-channel conversion aggregates are fused into one aggregate
and one join.  The analyses below it (cohorts, segments, gap percentiles, monthly
status, plan revenue) all start from the same per-user columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import day_diff, join_user_rows, month_start_date, month_start_ts, percentage, year_start_ts

# End of the recorded history; the default evaluation date of subscription status.
DEFAULT_AS_OF = dt.date(2023, 3, 31)

# Plan lengths behind the status rule.
YEARLY_PLAN_MONTHS = 12
MONTHLY_PLAN_MONTHS = 3
TRIAL_DAYS = 7

# Package prices of the two plans.
PRICE_3M = "89.99"
PRICE_12M = "299.99"

FUNNEL_STAGES = ("1_signup", "2_trial", "3_monthly", "4_yearly")
STATUSES = ("active_yearly", "active_monthly", "active_trial", "churned")
GAP_COLUMNS = (
    "days_signup_to_trial",
    "days_trial_to_3m",
    "days_signup_to_3m",
    "days_3m_to_12m",
    "days_signup_to_12m",
)


def _date_lit(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def agg_first_channels(conversions: DataFrame) -> DataFrame:
    """Per user id: first paid time, least paid campaign name, first organic time, channel counts.

    One pass over the conversions replaces a paid and an organic aggregate.  The
    campaign name is the alphabetical minimum, chosen independently of the time.
    """
    paid = F.col("conversion_type") == "paid"
    organic = F.col("conversion_type") == "organic"
    return conversions.groupBy("user_id").agg(
        F.min(F.when(paid, F.col("signup_date"))).alias("first_paid_date"),
        F.min(F.when(paid, F.col("campaign_name"))).alias("first_paid_campaign"),
        F.min(F.when(organic, F.col("signup_date"))).alias("first_organic_date"),
        F.count_if(paid).alias("paid_rows"),
        F.count_if(organic).alias("organic_rows"),
    )


def filter_conversion_channel(conversions: DataFrame, channel: str) -> DataFrame:
    """Conversions whose staged type is exactly ``channel`` ('paid ' is neither channel)."""
    return conversions.where(F.col("conversion_type") == channel)


def agg_first_paid(conversions: DataFrame) -> DataFrame:
    """Per user id over exactly-paid rows: earliest time and, independently, the least campaign name."""
    return filter_conversion_channel(conversions, "paid").groupBy("user_id").agg(
        F.min("signup_date").alias("first_paid_date"), F.min("campaign_name").alias("first_paid_campaign")
    )


def agg_first_organic(conversions: DataFrame) -> DataFrame:
    """Per user id over exactly-organic rows: earliest time."""
    return filter_conversion_channel(conversions, "organic").groupBy("user_id").agg(
        F.min("signup_date").alias("first_organic_date")
    )


def join_user_channels(users: DataFrame, conversions: DataFrame) -> DataFrame:
    """Staged users with their channel aggregate (one fused aggregate, one left join)."""
    channels = agg_first_channels(conversions.where(F.col("user_id").isNotNull()))
    return join_user_rows(users, channels)


def signup_cohorts() -> list[Column]:
    """Signup day, start of month and start of year (timestamps, not numbers)."""
    return [
        F.to_date("signup_date").alias("signup_day"),
        month_start_ts("signup_date").alias("signup_month"),
        year_start_ts("signup_date").alias("signup_year"),
    ]


def milestone_flags() -> list[Column]:
    return [
        F.col("trial_date").isNotNull().alias("has_trial"),
        F.col("subscr_3m_date").isNotNull().alias("has_3m_subscription"),
        F.col("subscr_12m_date").isNotNull().alias("has_12m_subscription"),
    ]


def funnel_stage() -> Column:
    """Furthest milestone present; earlier steps are not required."""
    return (
        F.when(F.col("subscr_12m_date").isNotNull(), F.lit("4_yearly"))
        .when(F.col("subscr_3m_date").isNotNull(), F.lit("3_monthly"))
        .when(F.col("trial_date").isNotNull(), F.lit("2_trial"))
        .otherwise(F.lit("1_signup"))
    )


def subscription_status(as_of: dt.date | str | Column) -> Column:
    """Status at ``as_of``: a plan is active through its expiry day (month ends clamp)."""
    day = _date_lit(as_of)
    return (
        F.when(F.add_months("subscr_12m_date", YEARLY_PLAN_MONTHS) >= day, F.lit("active_yearly"))
        .when(F.add_months("subscr_3m_date", MONTHLY_PLAN_MONTHS) >= day, F.lit("active_monthly"))
        .when(F.date_add(F.to_date("trial_date"), TRIAL_DAYS) >= day, F.lit("active_trial"))
        .otherwise(F.lit("churned"))
    )


def funnel_durations() -> list[Column]:
    return [
        day_diff("trial_date", "signup_date").alias("days_signup_to_trial"),
        day_diff("subscr_3m_date", "trial_date").alias("days_trial_to_3m"),
        day_diff("subscr_3m_date", "signup_date").alias("days_signup_to_3m"),
        day_diff("subscr_12m_date", "subscr_3m_date").alias("days_3m_to_12m"),
        day_diff("subscr_12m_date", "signup_date").alias("days_signup_to_12m"),
    ]


def acquisition_three_way() -> Column:
    """'paid' if an exactly-paid conversion exists, else 'organic' if an organic one, else 'unknown'."""
    return (
        F.when(F.coalesce(F.col("paid_rows"), F.lit(0)) > 0, F.lit("paid"))
        .when(F.coalesce(F.col("organic_rows"), F.lit(0)) > 0, F.lit("organic"))
        .otherwise(F.lit("unknown"))
    )


def mart_subscription_funnel(users: DataFrame, conversions: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per staged user row, 24 columns."""
    return funnel_from_channels(join_user_channels(users, conversions), as_of)


def funnel_from_channels(joined: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The funnel of staged user rows that are joined with their first channels."""
    d = funnel_durations()
    flags = milestone_flags()
    cohorts = signup_cohorts()
    return joined.select(
        "user_id",
        "email",
        "age",
        "registration_type",
        "marketing_12m_subscr",
        "signup_date",
        *cohorts,
        "trial_date",
        flags[0],
        d[0],
        "subscr_3m_date",
        flags[1],
        d[1],
        d[2],
        "subscr_12m_date",
        flags[2],
        d[3],
        d[4],
        "first_paid_campaign",
        acquisition_three_way().alias("acquisition_type"),
        funnel_stage().alias("funnel_stage"),
        subscription_status(as_of).alias("subscription_status"),
    )


def user_first_channel_dates(conversions: DataFrame) -> DataFrame:
    """Per user id (null id its own row) with an exactly paid or organic conversion."""
    return (
        agg_first_channels(conversions)
        .where((F.col("paid_rows") > 0) | (F.col("organic_rows") > 0))
        .select("user_id", "first_paid_date", "first_paid_campaign", "first_organic_date")
    )


def _distinct_users(users: DataFrame) -> DataFrame:
    """One row per user id; copies of a user row are identical, so any copy will do."""
    return users.dropDuplicates(["user_id"])


def signup_cohort_funnel(users: DataFrame) -> DataFrame:
    """Per signup month: users reaching trial, 3-month and yearly plans, with rates."""
    base = _distinct_users(users.where(F.col("signup_date").isNotNull()))
    agg = base.groupBy(month_start_ts("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("trial_date").isNotNull()).alias("trial_users"),
        F.count_if(F.col("subscr_3m_date").isNotNull()).alias("monthly_users"),
        F.count_if(F.col("subscr_12m_date").isNotNull()).alias("yearly_users"),
    )
    return agg.select(
        "signup_month",
        "users",
        "trial_users",
        "monthly_users",
        "yearly_users",
        percentage("trial_users", "users").alias("trial_rate"),
        percentage("monthly_users", "users").alias("monthly_rate"),
        percentage("yearly_users", "users").alias("yearly_rate"),
    )


def funnel_by_segment(funnel: DataFrame) -> DataFrame:
    """Stage counts per acquisition channel and registration type."""
    base = _distinct_users(funnel)
    stage = F.col("funnel_stage")
    agg = base.groupBy("acquisition_type", "registration_type").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(stage == "1_signup").alias("signup_only"),
        F.count_if(stage == "2_trial").alias("trial"),
        F.count_if(stage == "3_monthly").alias("monthly"),
        F.count_if(stage == "4_yearly").alias("yearly"),
    )
    return agg.select("*", percentage("yearly", "users").alias("yearly_share"))


def nearest_rank_stats(values: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    The p-th percentile is the smallest value v with at least p percent of the
    values <= v.  Values are first counted per (group, value); the running count
    is then taken over those counts, whose number is bounded by the value domain
    (day gaps span a few thousand days), never by the number of rows.
    """
    from pyspark.sql import Window

    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        group,
        value,
        F.sum("_n").over(w).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    aggs = [F.max("_total").cast("bigint").alias("n"), F.min(value).cast("bigint").alias("min"), F.max(value).cast("bigint").alias("max")]
    for name, p in percents.items():
        rank = F.greatest(F.ceil(F.col("_total") * F.lit(p) / F.lit(100)), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).cast("bigint").alias(name))
    return cum.groupBy(group).agg(*aggs)


def funnel_duration_percentiles(funnel: DataFrame) -> DataFrame:
    """Exact nearest-rank count, min, quartiles, 90th percentile and max of each day gap."""
    base = _distinct_users(funnel)
    long = base.select(
        F.explode(
            F.array(*[F.struct(F.lit(g).alias("gap"), F.col(g).alias("days")) for g in GAP_COLUMNS])
        ).alias("g")
    ).select("g.gap", "g.days").where(F.col("days").isNotNull())
    stats = nearest_rank_stats(long, "gap", "days", {"p25_days": 25, "median_days": 50, "p75_days": 75, "p90_days": 90})
    gaps = funnel.sparkSession.range(1).select(F.explode(F.array(*[F.lit(g) for g in GAP_COLUMNS])).alias("gap"))
    return gaps.join(stats, "gap", "left").select(
        "gap",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n_users"),
        F.col("min").alias("min_days"),
        "p25_days",
        "median_days",
        "p75_days",
        "p90_days",
        F.col("max").alias("max_days"),
    )


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def _last_month_end_index(d: Column) -> Column:
    """Index of the last month whose final day is on or before ``d``."""
    idx = _month_index(d)
    return F.when(d == F.last_day(d), idx).otherwise(idx - 1)


def monthly_active_subscribers(users: DataFrame, first_month: str = "2019-01", last_month: str = "2023-03") -> DataFrame:
    """Status counts at every month end, each user evaluated as of that date.

    A user's status over successive month ends is a run of 'active_yearly' month
    ends, then 'active_monthly', then 'active_trial', then 'churned' (each run
    possibly empty), starting at the month of signup.  Each user therefore emits at
    most eight +1/-1 boundary events instead of one row per month; the events are
    summed per (status, month) and a running sum over the month calendar, whose
    length is fixed by the two parameters, turns them into counts.
    """
    spark = users.sparkSession
    first_idx = int(first_month[:4]) * 12 + int(first_month[5:7]) - 1
    last_idx = int(last_month[:4]) * 12 + int(last_month[5:7]) - 1
    base = _distinct_users(users.where(F.col("signup_date").isNotNull()))
    s = _month_index(F.to_date("signup_date"))
    ends = [
        ("active_yearly", _last_month_end_index(F.add_months("subscr_12m_date", YEARLY_PLAN_MONTHS))),
        ("active_monthly", _last_month_end_index(F.add_months("subscr_3m_date", MONTHLY_PLAN_MONTHS))),
        ("active_trial", _last_month_end_index(F.date_add(F.to_date("trial_date"), TRIAL_DAYS))),
    ]
    runs = []
    start = s
    for status, end in ends:
        runs.append(F.struct(F.lit(status).alias("status"), start.alias("lo"), end.alias("hi")))
        start = F.when(end.isNull(), start).otherwise(F.greatest(start, end + 1))
    runs.append(F.struct(F.lit("churned").alias("status"), start.alias("lo"), F.lit(last_idx).alias("hi")))
    intervals = (
        base.select(F.explode(F.array(*runs)).alias("r"))
        .select(
            "r.status",
            F.greatest("r.lo", F.lit(first_idx)).alias("lo"),
            # least() skips nulls, so a missing plan end must stay null explicitly
            F.when(F.col("r.hi").isNotNull(), F.least("r.hi", F.lit(last_idx))).alias("hi"),
        )
        .where(F.col("hi").isNotNull() & (F.col("hi") >= F.col("lo")))
    )
    events = intervals.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("idx"), F.lit(1).alias("delta")),
                F.struct((F.col("hi") + 1).alias("idx"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
        F.col("status").alias("subscription_status"),
    ).select("subscription_status", "e.idx", "e.delta")
    deltas = events.where(F.col("idx") <= last_idx).groupBy("subscription_status", "idx").agg(F.sum("delta").alias("delta"))
    calendar = spark.range(first_idx, last_idx + 1).select(
        F.col("id").cast("int").alias("idx"),
        F.explode(F.array(*[F.lit(x) for x in STATUSES])).alias("subscription_status"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy("subscription_status").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month_first = F.make_date((F.col("idx") / 12).cast("int"), (F.col("idx") % 12 + 1).cast("int"), F.lit(1))
    return calendar.join(deltas, ["subscription_status", "idx"], "left").select(
        F.last_day(month_first).alias("month_end"),
        "subscription_status",
        F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("users"),
    )


def subscription_revenue_by_month(users: DataFrame) -> DataFrame:
    """Plan starts per calendar month and their revenue at the package prices, exact to the cent."""
    base = _distinct_users(users)
    starts = base.select(
        F.explode(
            F.array(
                F.struct(month_start_date("subscr_3m_date").alias("month"), F.lit(1).alias("is_3m")),
                F.struct(month_start_date("subscr_12m_date").alias("month"), F.lit(0).alias("is_3m")),
            )
        ).alias("s")
    ).select("s.month", "s.is_3m").where(F.col("month").isNotNull())
    agg = starts.groupBy("month").agg(
        F.count_if(F.col("is_3m") == 1).alias("starts_3m"),
        F.count_if(F.col("is_3m") == 0).alias("starts_12m"),
    )
    revenue = F.col("starts_3m").cast("decimal(20,0)") * F.lit(PRICE_3M).cast("decimal(6,2)") + F.col(
        "starts_12m"
    ).cast("decimal(20,0)") * F.lit(PRICE_12M).cast("decimal(6,2)")
    return agg.select("month", "starts_3m", "starts_12m", revenue.cast("double").alias("revenue"))

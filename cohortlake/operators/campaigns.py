"""Campaign analytics: daily spend and traffic per listed campaign, with unit costs.

Costs are rounded to cents per row and summed as ``decimal`` so that a daily total
is exact whatever the summation order.  Conversions are attributed by normalised
campaign name over the whole history (lifetime conversions repeat on every day of
a campaign and on every campaign sharing the name).  Both sides are aggregated
before any join; the campaign list is small but its size is not assumed, so no
broadcast is forced and adaptive execution picks the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import cents, coalesce_zero, money, money_ratio, normalize_text, rounded_ratio


def agg_campaign_daily(performance: DataFrame) -> DataFrame:
    """Per campaign id and day: summed impressions, clicks and exact cost (decimal)."""
    return performance.groupBy("campaign_id", "year_month_day").agg(
        F.sum("impressions").alias("daily_impressions"),
        F.sum("clicks").alias("daily_clicks"),
        F.sum(money("cost")).alias("daily_cost_dec"),
        F.count(F.lit(1)).alias("rows"),
    )


def filter_attributed_conversions(conversions: DataFrame) -> DataFrame:
    """Conversions that name a campaign; an empty name still counts."""
    return conversions.where(F.col("campaign_name").isNotNull())


def agg_campaign_conversions(conversions: DataFrame) -> DataFrame:
    """Per trimmed, lower-cased campaign name: conversions and exact distinct converting users."""
    return (
        filter_attributed_conversions(conversions)
        .groupBy(normalize_text("campaign_name").alias("campaign_name"))
        .agg(
            F.count(F.lit(1)).alias("total_conversions"),
            F.count_distinct("user_id").alias("unique_users_converted"),
        )
    )


def click_through_rate(clicks: str, impressions: str):
    return rounded_ratio(clicks, impressions, 100, 4)


def mart_campaign_analytics(campaigns: DataFrame, performance: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per staged campaign row and metrics day of its id (a campaign without metrics keeps one null day)."""
    return analytics_from_aggregates(campaigns, agg_campaign_daily(performance), agg_campaign_conversions(conversions))


def analytics_from_aggregates(campaigns: DataFrame, daily: DataFrame, attributed: DataFrame) -> DataFrame:
    """Campaign analytics from the campaign list, metrics per day and lifetime conversions per name."""
    # Lifetime conversions are attached to the (small) campaign list before the daily rows fan it out.
    joined = join_campaign_daily(join_campaign_attribution(campaigns, attributed), daily)
    conv = coalesce_zero("total_conversions")
    return joined.select(
        "campaign_id",
        "campaign_name",
        "campaign_status",
        "year_month_day",
        "daily_impressions",
        "daily_clicks",
        F.col("daily_cost_dec").cast("double").alias("daily_cost"),
        conv.alias("total_conversions"),
        coalesce_zero("unique_users_converted").alias("unique_users_converted"),
        click_through_rate("daily_clicks", "daily_impressions").alias("click_through_rate"),
        cost_per_click("daily_cost_dec", "daily_clicks").alias("cost_per_click"),
        cost_per_conversion("daily_cost_dec", conv).alias("cost_per_conversion"),
    )


def join_campaign_daily(campaigns: DataFrame, daily: DataFrame) -> DataFrame:
    """Campaign rows with their daily sums by exact id; a campaign without metrics keeps one null row."""
    return campaigns.join(daily, "campaign_id", "left")


def join_campaign_attribution(campaigns: DataFrame, attributed: DataFrame) -> DataFrame:
    """Campaign rows with lifetime conversions of their normalised name (no date condition)."""
    return campaigns.join(attributed, "campaign_name", "left")


def cost_per_click(cost_dec, clicks):
    """Daily cost over clicks to cents; 0 unless clicks > 0."""
    return money_ratio(cost_dec, clicks)


def cost_per_conversion(cost_dec, conversions):
    """One day's cost over lifetime conversions to cents; 0 without conversions."""
    return money_ratio(cost_dec, conversions)


def campaign_lifetime_performance(campaigns: DataFrame, performance: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per distinct listed campaign id: lifetime totals counted once each, CTR and cost per conversion."""
    ids = (
        campaigns.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.min("campaign_name").alias("campaign_name"))
    )
    metrics = performance.groupBy("campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(money("cost")).alias("cost_dec"),
        F.count_distinct("year_month_day").alias("active_days"),
    )
    attributed = agg_campaign_conversions(conversions)
    joined = ids.join(metrics, "campaign_id", "left").join(attributed, "campaign_name", "left")
    conv = coalesce_zero("total_conversions")
    cost_dec = F.coalesce(F.col("cost_dec"), F.lit(0).cast("decimal(30,2)"))
    return joined.select(
        "campaign_id",
        "campaign_name",
        coalesce_zero("impressions").alias("impressions"),
        coalesce_zero("clicks").alias("clicks"),
        cost_dec.cast("double").alias("cost"),
        coalesce_zero("active_days").alias("active_days"),
        conv.alias("conversions"),
        coalesce_zero("unique_users_converted").alias("unique_users_converted"),
        click_through_rate("clicks", "impressions").alias("click_through_rate"),
        money_ratio(cost_dec, conv).alias("cost_per_conversion"),
    ).select(
        "campaign_id",
        "campaign_name",
        "impressions",
        "clicks",
        "cost",
        "active_days",
        "conversions",
        "unique_users_converted",
        F.when(F.col("impressions") > 0, F.col("click_through_rate")).otherwise(F.lit(0.0)).alias("click_through_rate"),
        "cost_per_conversion",
    )


def campaign_monthly_performance(performance: DataFrame) -> DataFrame:
    """Per campaign id and calendar month of the metrics feed, orphan ids included."""
    rows = performance.where(F.col("campaign_id").isNotNull() & F.col("year_month_day").isNotNull())
    agg = rows.groupBy("campaign_id", F.trunc("year_month_day", "month").alias("month")).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(money("cost")).cast("double").alias("cost"),
        F.count_distinct("year_month_day").alias("active_days"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg


def campaign_daily_filled(performance: DataFrame) -> DataFrame:
    """Gap-free daily series per campaign id between its first and last metrics day.

    Days are generated per campaign with ``sequence`` over the campaign's own date
    range, so the output is bounded by the span of each campaign, and joined back to
    the daily sums (both sides keyed by campaign id and day).
    """
    rows = performance.where(F.col("campaign_id").isNotNull() & F.col("year_month_day").isNotNull())
    daily = rows.groupBy("campaign_id", "year_month_day").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(money("cost")).alias("cost_dec"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    spans = daily.groupBy("campaign_id").agg(F.min("year_month_day").alias("lo"), F.max("year_month_day").alias("hi"))
    days = spans.select("campaign_id", F.explode(F.sequence("lo", "hi")).alias("year_month_day"))
    joined = days.join(daily, ["campaign_id", "year_month_day"], "left")
    return joined.select(
        "campaign_id",
        "year_month_day",
        coalesce_zero("impressions").alias("impressions"),
        coalesce_zero("clicks").alias("clicks"),
        F.coalesce(F.col("cost_dec"), F.lit(0).cast("decimal(30,2)")).cast("double").alias("cost"),
        F.col("n_rows").isNotNull().alias("has_rows"),
    )


def campaign_feed_reconciliation(performance: DataFrame, cost_feed: DataFrame) -> DataFrame:
    """Per campaign id and day in either feed: sums of both feeds where they disagree or one is missing."""

    def sums(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.where(F.col("campaign_id").isNotNull() & F.col("year_month_day").isNotNull())
            .groupBy("campaign_id", "year_month_day")
            .agg(
                F.sum(money("cost")).alias(f"{prefix}_cost_dec"),
                F.sum("clicks").alias(f"{prefix}_clicks"),
                F.sum("impressions").alias(f"{prefix}_impressions"),
                F.lit(True).alias(f"{prefix}_present"),
            )
        )

    both = sums(performance, "performance").join(sums(cost_feed, "feed"), ["campaign_id", "year_month_day"], "full")
    in_both = F.col("performance_present").isNotNull() & F.col("feed_present").isNotNull()
    differs = (
        ~F.col("performance_cost_dec").eqNullSafe(F.col("feed_cost_dec"))
        | ~F.col("performance_clicks").eqNullSafe(F.col("feed_clicks"))
        | ~F.col("performance_impressions").eqNullSafe(F.col("feed_impressions"))
    )
    zero = F.lit(0).cast("decimal(30,2)")
    diff = F.coalesce("performance_cost_dec", zero) - F.coalesce("feed_cost_dec", zero)
    return both.where(~in_both | differs).select(
        "campaign_id",
        "year_month_day",
        F.col("performance_cost_dec").cast("double").alias("performance_cost"),
        F.col("feed_cost_dec").cast("double").alias("feed_cost"),
        "performance_clicks",
        "feed_clicks",
        "performance_impressions",
        "feed_impressions",
        diff.cast("double").alias("cost_difference"),
        in_both.alias("in_both"),
    )


def campaign_status_conflicts(campaigns: DataFrame) -> DataFrame:
    """Campaign ids listed more than once, with their number of rows, statuses and names."""
    return (
        campaigns.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("campaign_status").alias("n_statuses"),
            F.count_distinct("campaign_name").alias("n_names"),
        )
        .where(F.col("n_rows") > 1)
    )


def campaign_name_collisions(campaigns: DataFrame) -> DataFrame:
    """Normalised names held by more than one distinct campaign id, with the sorted ids.

    The campaign list is a dimension; the id list per name is bounded by the ids
    sharing one name.
    """
    pairs = campaigns.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull()).select(
        "campaign_name", "campaign_id"
    ).distinct()
    return (
        pairs.groupBy("campaign_name")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("campaign_id")).alias("ids"))
        .where(F.col("n_ids") > 1)
    )


def campaign_return_on_spend(
    campaigns: DataFrame, performance: DataFrame, conversions: DataFrame, users: DataFrame,
    price_3m: str, price_12m: str,
) -> DataFrame:
    """Plan revenue attributed to each listed campaign id, against its lifetime spend.

    A real user is attributed to the least campaign name among their exactly-paid
    conversions (the channel rule of the funnel mart).  Each plan start of that
    user is credited at its package price to every campaign id carrying the name;
    spend is the campaign id's lifetime cost.  paying_users counts users with at
    least one plan start.  return_on_spend = revenue / spend
    to 4 places, computed exactly from cents (null unless spend is positive).
    """
    first_paid = (
        conversions.where((F.col("conversion_type") == "paid") & F.col("user_id").isNotNull() & F.col("campaign_name").isNotNull())
        .groupBy("user_id")
        .agg(F.min("campaign_name").alias("raw_name"))
        .select("user_id", normalize_text("raw_name").alias("campaign_name"))
    )
    plans = users.dropDuplicates(["user_id"]).select(
        "user_id",
        F.col("subscr_3m_date").isNotNull().cast("int").alias("has_3m"),
        F.col("subscr_12m_date").isNotNull().cast("int").alias("has_12m"),
    )
    revenue_by_name = (
        first_paid.join(plans, "user_id", "inner")
        .groupBy("campaign_name")
        .agg(
            F.count_if(F.col("has_3m") + F.col("has_12m") > 0).alias("paying_users"),
            F.sum("has_3m").alias("starts_3m"),
            F.sum("has_12m").alias("starts_12m"),
        )
    )
    ids = campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.min("campaign_name").alias("campaign_name"))
    spend = performance.groupBy("campaign_id").agg(F.sum(money("cost")).alias("spend_dec"))
    joined = ids.join(spend, "campaign_id", "left").join(revenue_by_name, "campaign_name", "left")
    revenue = coalesce_zero("starts_3m").cast("decimal(20,0)") * F.lit(price_3m).cast("decimal(8,2)") + coalesce_zero(
        "starts_12m"
    ).cast("decimal(20,0)") * F.lit(price_12m).cast("decimal(8,2)")
    spend_dec = F.coalesce("spend_dec", F.lit(0).cast("decimal(30,2)"))
    return joined.select(
        "campaign_id",
        "campaign_name",
        coalesce_zero("paying_users").alias("paying_users"),
        coalesce_zero("starts_3m").alias("starts_3m"),
        coalesce_zero("starts_12m").alias("starts_12m"),
        revenue.cast("double").alias("revenue"),
        spend_dec.cast("double").alias("spend"),
        rounded_ratio(cents(revenue), cents(spend_dec), 1, 4, zero_when_undefined=False).alias("return_on_spend"),
    )


def campaign_attribution_windows(campaigns: DataFrame, performance: DataFrame, conversions: DataFrame, days: int = 7) -> DataFrame:
    """Per campaign id and metrics day: conversions that follow within ``days`` days and before the next metrics day.

    Each metrics day is spread over the days it answers for, at most ``days`` + 1, so
    conversions counted per name, day and user meet it in a plain join.
    """
    ids = campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.min("campaign_name").alias("campaign_name"))
    active = performance.where(F.col("year_month_day").isNotNull()).select("campaign_id", "year_month_day").distinct().join(ids, "campaign_id")
    following = F.lead("year_month_day").over(Window.partitionBy("campaign_id").orderBy("year_month_day"))
    last = F.least(F.date_add("year_month_day", days), F.date_sub(following, 1))  # a missing next day is left out
    answered = active.withColumn("last", last).withColumn("day", F.explode(F.sequence("year_month_day", "last")))
    converted = (
        filter_attributed_conversions(conversions)
        .groupBy(normalize_text("campaign_name").alias("campaign_name"), F.to_date("signup_date").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        answered.join(converted, ["campaign_name", "day"], "left")
        .groupBy("campaign_id", "campaign_name", "year_month_day")
        .agg(coalesce_zero(F.sum("n")).alias("conversions"), F.count_distinct("user_id").alias("unique_users_converted"))
    )


def campaign_spend_anomalies(performance: DataFrame, days: int = 28) -> DataFrame:
    """Campaign days whose cost or clicks lie more than three deviations from the mean of the ``days`` days before.

    Days without rows count as 0.  The test is made on whole cents and clicks in exact
    arithmetic: with sum s and sum of squares q of n values, x is that far off if
    (n - 1) (n x - s)^2 > 9 n (n q - s^2).
    """
    before = Window.partitionBy("campaign_id").orderBy("year_month_day").rowsBetween(-days, -1)
    whole = "decimal(18,0)"
    filled = campaign_daily_filled(performance).select(
        "campaign_id", "year_month_day", "cost", "clicks", cents(money("cost")).cast(whole).alias("x_cost"), F.col("clicks").cast(whole).alias("x_clicks")
    )
    sums = [f(F.col(f"x_{name}")).over(before).alias(f"{at}_{name}") for name in ("cost", "clicks") for at, f in (("s", F.sum), ("q", lambda x: F.sum(x * x)))]
    judged = filled.select("*", F.count(F.lit(1)).over(before).alias("n"), *sums).where(F.col("n") == days)

    def results(name: str, unit: int) -> list:
        x, s, q = (F.col(f"{part}_{name}").cast("decimal(38,0)") for part in "xsq")
        off, spread = days * x - s, days * q - s * s
        return [
            (s.cast("double") / (days * unit)).alias(f"mean_{name}"),
            (F.sqrt(spread.cast("double") / (days * (days - 1))) / unit).alias(f"sd_{name}"),
            ((days - 1) * off * off > 9 * days * spread).alias(f"{name}_anomaly"),
        ]

    found = judged.select("*", *results("cost", 100), *results("clicks", 1)).where("cost_anomaly or clicks_anomaly")
    return found.select(
        "campaign_id", "year_month_day", "cost", "mean_cost", "sd_cost", "clicks", "mean_clicks", "sd_clicks", "cost_anomaly", "clicks_anomaly"
    )

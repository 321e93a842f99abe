"""Audits of the raw feeds and cross-model analyses.

Raw audits (column profile, repeated rows) run one aggregate per table.  Analyses
that classify events by their user (kept, excluded, unknown, missing) first count
events per (source, user id), so that the lookup join moves one row per user and
source instead of one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import join_user_rows, normalize_text, percentage
from ..sources.raw import RawTables
from ..sources.schemas import RAW_SCHEMAS, RAW_TABLES
from . import subscriptions, users as users_ops, web

# Relative standard deviation of the HyperLogLog++ sketches behind the estimated
# distinct counts; 1% keeps 95% of groups well inside a 5% error.
APPROX_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the values.
QUANTILE_ACCURACY = 10000


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_column_profile(raw: RawTables) -> DataFrame:
    """Rows, nulls, exact distinct non-null values and null share of every raw column."""
    parts = []
    for table in RAW_TABLES:
        cols = RAW_SCHEMAS[table].fieldNames()
        df = raw[table]
        aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
        wide = df.agg(*aggs)
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").alias("distinct_values"))
            for i, c in enumerate(cols)
        ]
        parts.append(
            wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
                F.lit(table).alias("table_name"),
                "e.column_name",
                "rows",
                F.col("e.nulls").cast("bigint").alias("nulls"),
                F.col("e.distinct_values").cast("bigint").alias("distinct_values"),
                F.when(F.col("rows") > 0, F.col("e.nulls") / F.col("rows")).otherwise(F.lit(0.0)).alias("null_share"),
            )
        )
    return _union_all(parts)


def duplicate_event_audit(raw: RawTables) -> DataFrame:
    """Total, distinct and repeated rows of each raw table (nulls compare equal)."""
    parts = []
    for table in RAW_TABLES:
        df = raw[table]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union_all(parts)


def members_dedup(members: DataFrame) -> DataFrame:
    """One row per distinct raw user id, columns unchanged (copies of an id are identical)."""
    return members.dropDuplicates(["user_id"])


def excluded_user_event_share(models) -> DataFrame:
    """Per event source: rows of kept, excluded, unknown and missing users."""
    status = web.member_status(models.raw.members, models["stg_users"])
    funnel = models["int_email_funnel"]
    sources = [
        models["stg_visits"].select(F.lit("visits").alias("source"), "user_id"),
        models["stg_conversions"].select(F.lit("conversions").alias("source"), "user_id"),
        funnel.select(F.col("email_status").alias("source"), "user_id"),
    ]
    per_user = _union_all(sources).groupBy("source", "user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_user.join(status, "user_id", "left")
    uid = F.col("user_id")

    def part(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    agg = joined.groupBy("source").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        part(F.col("is_real")).alias("kept_user_rows"),
        part(~F.col("is_real")).alias("excluded_user_rows"),
        part(uid.isNotNull() & F.col("is_real").isNull()).alias("unknown_user_rows"),
        part(uid.isNull()).alias("null_user_rows"),
    )
    return agg.select(
        "*",
        F.when(F.col("total_rows") > 0, F.col("excluded_user_rows") / F.col("total_rows")).otherwise(F.lit(0.0)).alias(
            "excluded_share"
        ),
    )


def conversion_channel_mix_monthly(conversions: DataFrame) -> DataFrame:
    """Conversions, converting users and attributed rows per month and channel."""
    t = F.col("conversion_type")
    channel = (
        F.when(t.isNull(), F.lit("missing"))
        .when(t == "paid", F.lit("paid"))
        .when(t == "organic", F.lit("organic"))
        .otherwise(F.lit("other"))
    )
    return conversions.groupBy(F.trunc(F.to_date("signup_date"), "month").alias("month"), channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("campaign_name").isNotNull() & (F.col("campaign_name") != "")).alias("with_campaign"),
    )


def approx_page_unique_visitors(visits: DataFrame) -> DataFrame:
    """Per page value: exact visits and a HyperLogLog++ estimate of distinct visitors."""
    return visits.groupBy("webpages").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_unique_visitors"),
    )


def approx_campaign_unique_converters(conversions: DataFrame) -> DataFrame:
    """Per normalised campaign name: exact conversions and estimated distinct converting users."""
    return (
        conversions.where(F.col("campaign_name").isNotNull())
        .groupBy(normalize_text("campaign_name").alias("campaign_name"))
        .agg(
            F.count(F.lit(1)).alias("total_conversions"),
            F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_unique_users"),
        )
    )


def approx_daily_unique_visitors(visits: DataFrame) -> DataFrame:
    """Per visit day: exact visits and estimated distinct visitors."""
    return (
        visits.where(F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date").alias("visit_day"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_unique_visitors"),
        )
    )


def approx_days_to_conversion_quantiles(profile: DataFrame) -> DataFrame:
    """Approximate p50, p90, p99 of days to first conversion, one value per distinct user."""
    values = profile.where(F.col("days_to_conversion").isNotNull()).dropDuplicates(["user_id"])
    q = F.percentile_approx("days_to_conversion", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = values.agg(F.count(F.lit(1)).alias("n_users"), q.alias("q"))
    return agg.select(
        "n_users",
        F.col("q")[0].cast("bigint").alias("p50_days"),
        F.col("q")[1].cast("bigint").alias("p90_days"),
        F.col("q")[2].cast("bigint").alias("p99_days"),
    )


def user_360(models) -> DataFrame:
    """One row per distinct real user id combining the marts' per-user figures.

    Built from the distinct staged users, so visits before signup count each visit
    once; email totals come straight from the unified log.
    """
    users = models["stg_users"].dropDuplicates(["user_id"])
    conversions = models["stg_conversions"]
    visits = models["stg_visits"]
    conv = users_ops.agg_user_conversions(conversions)
    profile = join_user_rows(users.select("user_id"), conv).select(
        "user_id",
        users_ops.acquisition_two_way(F.coalesce("paid_conversions", F.lit(0))).alias("acquisition_type"),
        F.coalesce("total_conversions", F.lit(0).cast("bigint")).alias("total_conversions"),
    )
    funnel = users.select(
        "user_id",
        subscriptions.funnel_stage().alias("funnel_stage"),
        subscriptions.subscription_status(models.as_of).alias("subscription_status"),
    )
    behaviour = web.mart_web_behavior(users, visits).select(
        "user_id",
        F.coalesce("total_visits", F.lit(0).cast("bigint")).alias("total_visits"),
        "first_visit_page",
        "visits_before_signup",
    )
    status = F.col("email_status")
    mail = (
        models["int_email_funnel"]
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            (F.count_distinct("emails") + F.max(F.col("emails").isNull().cast("int"))).cast("bigint").alias("email_campaigns"),
            F.count_if(status == "sent").alias("emails_sent"),
            F.count_if(status == "opened").alias("emails_opened"),
            F.count_if(status == "clicked").alias("emails_clicked"),
            F.count_if(status == "delivered").alias("emails_delivered"),
        )
    )
    zero = F.lit(0).cast("bigint")
    joined = join_user_rows(join_user_rows(join_user_rows(profile, funnel, "inner"), behaviour, "inner"), mail)
    return joined.select(
        "user_id",
        "acquisition_type",
        "funnel_stage",
        "subscription_status",
        "total_conversions",
        "total_visits",
        "first_visit_page",
        "visits_before_signup",
        F.coalesce("email_campaigns", zero).alias("email_campaigns"),
        F.coalesce("emails_sent", zero).alias("emails_sent"),
        F.coalesce("emails_opened", zero).alias("emails_opened"),
        F.coalesce("emails_clicked", zero).alias("emails_clicked"),
        percentage(F.coalesce("emails_opened", zero), F.coalesce("emails_delivered", zero)).alias("overall_open_rate"),
    )

"""Email engagement: the unified email log pivoted to funnel counts and rates.

The six event tables are a ``UNION ALL`` (no shuffle), counted per user and
campaign with conditional counts in a single aggregate, which Spark runs as a
partial aggregate before the shuffle.  Only then are the counts joined to the
users, so the join moves one row per (user, campaign) instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import join_user_rows, percentage

STATUS_COUNTS = (
    ("sent", "total_sent"),
    ("delivered", "total_delivered"),
    ("opened", "total_opened"),
    ("clicked", "total_clicked"),
    ("bounced", "total_bounced"),
    ("spam", "total_spam"),
)

# rate column -> (numerator, denominator)
RATES = (
    ("delivery_rate", "total_delivered", "total_sent"),
    ("open_rate", "total_opened", "total_delivered"),
    ("click_to_open_rate", "total_clicked", "total_opened"),
    ("bounce_rate", "total_bounced", "total_sent"),
    ("spam_rate", "total_spam", "total_sent"),
)


def status_count_aggs() -> list[Column]:
    return [F.count_if(F.col("email_status") == s).alias(c) for s, c in STATUS_COUNTS]


def agg_email_pivot(funnel: DataFrame, keys: tuple[str, ...] = ("user_id", "emails")) -> DataFrame:
    """Per key: count of events of each status, first and last send date (null without a send)."""
    sent = F.col("email_status") == "sent"
    return funnel.groupBy(*keys).agg(
        *status_count_aggs(),
        F.min(F.when(sent, F.col("event_date"))).alias("first_sent_date"),
        F.max(F.when(sent, F.col("event_date"))).alias("last_sent_date"),
    )


def email_rates(names=RATES) -> list[Column]:
    """Funnel percentages to 2 places, 0 when the denominator is 0; they may exceed 100."""
    return [percentage(num, den).alias(name) for name, num, den in names]


def join_user_email(users: DataFrame, counts: DataFrame) -> DataFrame:
    """Staged users with their per-campaign email counts (inner join: users without events drop out)."""
    return join_user_rows(users.select("user_id", "email", "registration_type", "signup_date_clean"), counts, "inner")


def mart_email_engagement(users: DataFrame, funnel: DataFrame) -> DataFrame:
    """One row per staged user row and email campaign of that user's events (inner join)."""
    return engagement_from_counts(users, agg_email_pivot(funnel.where(F.col("user_id").isNotNull())))


def engagement_from_counts(users: DataFrame, counts: DataFrame) -> DataFrame:
    """Email engagement from staged user rows and event counts per user and campaign."""
    return join_user_email(users, counts).select(
        "user_id",
        "email",
        "registration_type",
        "signup_date_clean",
        F.col("emails").alias("email_campaign"),
        *[c for _, c in STATUS_COUNTS],
        "first_sent_date",
        "last_sent_date",
        *email_rates(),
    )


def _real_user_ids(users: DataFrame) -> DataFrame:
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def email_campaign_performance(users: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per staged campaign name: real users reached and event counts per step, with rates.

    Events are restricted to real users with a semi join (each event once, however
    often the user row repeats).  Distinct users are counted exactly.
    Few events share a user and campaign, so they are shuffled before they are
    counted: a task then holds the pairs of one shuffle partition, not of a whole file.
    """
    events = funnel.join(_real_user_ids(users), "user_id", "left_semi").repartition("emails", "user_id")
    agg = events.groupBy(F.col("emails").alias("email_campaign")).agg(
        F.count_distinct("user_id").alias("users"),
        *[F.count_if(F.col("email_status") == s).alias(s) for s, _ in STATUS_COUNTS],
    )
    rates = (
        ("delivery_rate", "delivered", "sent"),
        ("open_rate", "opened", "delivered"),
        ("click_to_open_rate", "clicked", "opened"),
        ("bounce_rate", "bounced", "sent"),
        ("spam_rate", "spam", "sent"),
    )
    return agg.select("email_campaign", "users", *[s for s, _ in STATUS_COUNTS], *email_rates(rates))


def email_daily_activity(funnel: DataFrame) -> DataFrame:
    """Per event date and status: events, distinct recipients, distinct campaigns."""
    return funnel.groupBy("event_date", "email_status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("emails").alias("campaigns"),
    )


def email_never_opened_users(engagement: DataFrame) -> DataFrame:
    """Real users with a delivered email of a campaign and no open of it."""
    return (
        engagement.where((F.col("total_delivered") >= 1) & (F.col("total_opened") == 0))
        .select("user_id", "email_campaign", "total_sent", "total_delivered", "last_sent_date")
        .dropDuplicates(["user_id", "email_campaign"])
    )


def email_send_hour_open_rates(users: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per weekday and hour of a campaign's first send to a real user: pairs, opened pairs, open rate.

    Each (real user, campaign) pair with a send counts once, at the time of its
    first send; it is opened when the pair has at least one open event.
    """
    events = funnel.join(_real_user_ids(users), "user_id", "left_semi")
    pairs = events.groupBy("user_id", "emails").agg(
        F.min(F.when(F.col("email_status") == "sent", F.col("event_timestamp"))).alias("first_send"),
        (F.count_if(F.col("email_status") == "opened") > 0).alias("opened"),
    ).where(F.col("first_send").isNotNull())
    agg = pairs.groupBy(
        F.dayofweek("first_send").alias("send_weekday"), F.hour("first_send").alias("send_hour")
    ).agg(F.count(F.lit(1)).alias("pairs"), F.count_if("opened").alias("opened_pairs"))
    return agg.select("send_weekday", "send_hour", "pairs", "opened_pairs", percentage("opened_pairs", "pairs").alias("open_rate"))


def email_message_funnel(users: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per email campaign: real users' messages, how many got each response, and rates that never exceed 100.

    An event belongs to the latest message of its user and campaign sent at or before it;
    events without one are counted as unmatched.  A click implies an open, an open a delivery.
    """
    is_sent = F.col("email_status") == "sent"
    events = (
        funnel.join(users.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id", "emails", "event_timestamp", "email_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    so_far = Window.partitionBy("user_id", "emails").orderBy("event_timestamp", ~is_sent).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent_at = F.last(F.when(is_sent, F.col("event_timestamp")), ignorenulls=True).over(so_far)

    def has(*statuses: str) -> Column:
        return F.bool_or(F.col("email_status").isin(*statuses))

    messages = (
        events.withColumn("sent_at", sent_at)
        .groupBy("user_id", "emails", "sent_at")
        .agg(
            has("delivered", "opened", "clicked").alias("delivered"),
            has("opened", "clicked").alias("opened"),
            has("clicked").alias("clicked"),
            has("bounced").alias("bounced"),
            has("spam").alias("spam"),
            F.sum("n").alias("n"),
        )
    )
    matched = F.col("sent_at").isNotNull()
    responses = ("delivered", "opened", "clicked", "bounced", "spam")
    counts = messages.groupBy("emails").agg(
        F.count_if(matched).alias("total_sent"),
        *[F.count_if(matched & F.col(r)).alias(f"total_{r}") for r in responses],
        F.coalesce(F.sum(F.when(~matched, F.col("n"))), F.lit(0)).alias("unmatched_events"),
    )
    return counts.select(
        F.col("emails").alias("email_campaign"),
        F.col("total_sent").alias("messages"),
        *[F.col(f"total_{r}").alias(r) for r in responses],
        "unmatched_events",
        *email_rates(),
    )

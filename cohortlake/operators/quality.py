"""Data-quality rules and their evaluation as Spark jobs.

The declared rules are data (``RULES``).  ``quality_report`` evaluates every rule of
a model in a single aggregate over that model (one scan per model, however many
rules it has) and unpivots the counts into one row per rule.

Counting: ``not_null`` counts null rows; ``accepted_values`` counts non-null rows
whose value is not exactly in the list (case-sensitive, untrimmed); ``unique``
counts non-null values minus distinct non-null values.  Repeated rows count each
time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    kind: str  # 'unique', 'not_null' or 'accepted_values'
    values: tuple[str, ...] = ()


REGISTRATION_TYPES = ("SSO", "EMAIL")


def _not_null(model: str, *columns: str) -> list[Rule]:
    return [Rule(model, c, "not_null") for c in columns]


# The declared rules, per model, in declaration order: 4 unique, 88 not_null, 11 accepted_values.
RULES: tuple[Rule, ...] = tuple(
    [Rule("stg_users", "user_id", "unique")]
    + _not_null("stg_users", "user_id", "email", "user_bot", "internal_user", "login_duration", "signup_date")
    + [Rule("stg_users", "registration_type", "accepted_values", REGISTRATION_TYPES)]
    + _not_null("stg_visits", "user_id", "visit_date", "webpages")
    + _not_null("stg_conversions", "user_id", "signup_date", "conversion_type")
    + [Rule("stg_conversions", "conversion_type", "accepted_values", ("paid", "organic"))]
    + _not_null("stg_email_sent", "user_id", "emails", "sent_email")
    + _not_null("stg_email_delivered", "user_id", "emails", "delivered_email")
    + _not_null("stg_email_opened", "user_id", "emails", "open_email")
    + _not_null("stg_email_clicked", "user_id", "emails", "clicked_email")
    + _not_null("stg_email_bounced", "user_id", "emails", "bounced_email")
    + _not_null("stg_email_spam", "user_id", "emails", "spam_email")
    + _not_null("stg_campaigns", "campaign_id", "campaign_name", "campaign_status")
    + [Rule("stg_campaigns", "campaign_status", "accepted_values", ("active", "inactive"))]
    + _not_null("stg_campaign_performance", "year_month_day", "campaign_id", "impressions", "clicks", "cost")
    + _not_null("stg_campaign_cost", "year_month_day", "campaign_id", "impressions", "clicks", "cost")
    + [Rule("mart_users", "user_id", "unique")]
    + _not_null(
        "mart_users",
        "user_id",
        "email",
        "registration_type",
        "signup_date",
        "total_conversions",
        "paid_conversions",
        "organic_conversions",
        "total_visits",
    )
    + [
        Rule("mart_users", "registration_type", "accepted_values", REGISTRATION_TYPES),
        Rule("mart_users", "acquisition_type", "accepted_values", ("paid", "organic")),
    ]
    + _not_null(
        "mart_email_engagement",
        "user_id",
        "email",
        "email_campaign",
        "total_sent",
        "total_delivered",
        "total_opened",
        "total_clicked",
        "total_bounced",
        "total_spam",
    )
    + _not_null(
        "mart_campaign_analytics",
        "campaign_id",
        "campaign_name",
        "campaign_status",
        "year_month_day",
        "daily_impressions",
        "daily_clicks",
        "daily_cost",
        "total_conversions",
        "unique_users_converted",
    )
    + [Rule("mart_campaign_analytics", "campaign_status", "accepted_values", ("active", "inactive"))]
    + [Rule("mart_subscription_funnel", "user_id", "unique")]
    + _not_null(
        "mart_subscription_funnel",
        "user_id",
        "email",
        "registration_type",
        "signup_date",
        "signup_day",
        "signup_month",
        "signup_year",
        "has_trial",
        "has_3m_subscription",
        "has_12m_subscription",
        "acquisition_type",
        "funnel_stage",
        "subscription_status",
    )
    + [
        Rule("mart_subscription_funnel", "registration_type", "accepted_values", REGISTRATION_TYPES),
        Rule("mart_subscription_funnel", "acquisition_type", "accepted_values", ("paid", "organic", "unknown")),
        Rule("mart_subscription_funnel", "funnel_stage", "accepted_values", ("1_signup", "2_trial", "3_monthly", "4_yearly")),
        Rule(
            "mart_subscription_funnel",
            "subscription_status",
            "accepted_values",
            ("active_yearly", "active_monthly", "active_trial", "churned"),
        ),
    ]
    + [Rule("mart_web_behavior", "user_id", "unique")]
    + _not_null("mart_web_behavior", "user_id", "email", "registration_type", "signup_date", "visits_before_signup", "converted_to_trial")
    + [Rule("mart_web_behavior", "registration_type", "accepted_values", REGISTRATION_TYPES)]
)

# Foreign keys described for the staged models (child model, column, parent model, column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_visits", "user_id", "stg_users", "user_id"),
    ("stg_conversions", "user_id", "stg_users", "user_id"),
    ("stg_email_sent", "user_id", "stg_users", "user_id"),
    ("stg_email_delivered", "user_id", "stg_users", "user_id"),
    ("stg_email_opened", "user_id", "stg_users", "user_id"),
    ("stg_email_clicked", "user_id", "stg_users", "user_id"),
    ("stg_email_bounced", "user_id", "stg_users", "user_id"),
    ("stg_email_spam", "user_id", "stg_users", "user_id"),
    ("stg_campaign_performance", "campaign_id", "stg_campaigns", "campaign_id"),
    ("stg_campaign_cost", "campaign_id", "stg_campaigns", "campaign_id"),
)

# Columns that must identify a row: the declared unique rules, plus campaign_id,
# described as the campaign key though not declared unique.
KEY_COLUMNS: tuple[tuple[str, str], ...] = tuple((r.model, r.column) for r in RULES if r.kind == "unique") + (
    ("stg_campaigns", "campaign_id"),
)


def rules_for(model: str) -> list[Rule]:
    return [r for r in RULES if r.model == model]


def models_with_rules() -> list[str]:
    seen: list[str] = []
    for r in RULES:
        if r.model not in seen:
            seen.append(r.model)
    return seen


def _failure_count(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return F.count_if(c.isNull())
    if rule.kind == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(*rule.values))
    if rule.kind == "unique":
        return F.count(c) - F.count_distinct(c)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def evaluate_model_rules(model: str, df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """All rules of one model in one aggregate, unpivoted to (model, column_name, rule, failures, passed)."""
    rules = rules if rules is not None else rules_for(model)
    aggs = [_failure_count(r).cast("bigint").alias(f"r{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(r.model).alias("model"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.kind).alias("rule"),
            F.col(f"r{i}").alias("failures"),
        )
        for i, r in enumerate(rules)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.model", "e.column_name", "e.rule", "e.failures", (F.col("e.failures") == 0).alias("passed")
    )


def check_model(model: str, df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and how many of the model's declared rules fail, in one pass."""
    counts = df.agg(F.count(F.lit(1)), *[_failure_count(r).alias(f"r{i}") for i, r in enumerate(rules_for(model))]).first()
    return counts[0], sum(failures > 0 for failures in counts[1:])


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every declared rule over the given models (name -> DataFrame)."""
    parts = [evaluate_model_rules(m, models[m]) for m in models_with_rules()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def dq_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(column).isNull())


def dq_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Non-null values outside the accepted list (exact comparison), with their row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def dq_relationships(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child keys with no parent row, with the number of child rows holding each."""
    parents = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    counts = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("_key"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return counts.join(parents, "_key", "left_anti").select(F.col("_key").cast("string").alias("value"), "n_records")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_unique_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated values of every key column, with model and column names."""
    return _union_all(
        [
            dq_unique(models[m], c).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "n_records")
            for m, c in KEY_COLUMNS
        ]
    )


def dq_accepted_values_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every offending value of every accepted-values rule, with its row count."""
    return _union_all(
        [
            dq_accepted_values(models[r.model], r.column, r.values).select(
                F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"), "value", "n_records"
            )
            for r in RULES
            if r.kind == "accepted_values"
        ]
    )


def dq_relationship_orphans(models: Mapping[str, DataFrame]) -> DataFrame:
    """Child keys of the described relationships with no parent in the staged parent model."""
    return _union_all(
        [
            dq_relationships(models[c], cc, models[p], pc).select(F.lit(c).alias("child_model"), "value", "n_records")
            for c, cc, p, pc in RELATIONSHIPS
        ]
    )

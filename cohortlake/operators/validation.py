"""Row-level validation of raw tables with clean and quarantine outputs.

Every row gets the sorted list of rules it breaks.  Rows breaking none go to a
clean table with their original columns; the others go to a quarantine table
with their reasons.  Clean plus quarantined rows equal the input as a multiset.
The per-id repeat rule uses an aggregate joined back by id (many-to-one), not a
window, so a very frequent id is split by adaptive execution instead of landing
in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.raw import RawTables
from ..sources.schemas import EMAIL_EVENTS
from ..sources.sinks import store_table
from .staging import USER_ID_MAX_LENGTH

VALIDATION_LAYER = "validation"
REGISTRATION_TYPES = ("SSO", "EMAIL")
CONVERSION_TYPES = ("paid", "organic")


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the failed checks (empty array when the row is clean).

    The checks are put in order here and names are gathered only for rows that fail one, as most rows are clean.
    """
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks, key=lambda check: check[0])]))
    return F.when(reduce(or_, [cond for _, cond in checks]), failed).otherwise(F.array().cast("array<string>"))


def member_checks(max_id_length: int = USER_ID_MAX_LENGTH) -> list[tuple[str, Column]]:
    reg = F.col("registration_type")
    return [
        ("user_id_too_long", F.length("user_id") > max_id_length),
        ("email_null", F.col("email").isNull()),
        ("user_bot_null", F.col("user_bot").isNull()),
        ("internal_user_null", F.col("internal_user").isNull()),
        ("login_duration_null", F.col("login_duration").isNull()),
        ("signup_date_null", F.col("signup_date").isNull()),
        ("registration_type_invalid", reg.isNotNull() & ~reg.isin(*REGISTRATION_TYPES)),
        ("user_id_repeated", F.coalesce(F.col("_id_rows"), F.lit(0)) > 1),
    ]


def annotate_members(members: DataFrame) -> DataFrame:
    """Raw user rows with a ``reasons`` array."""
    repeats = members.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    joined = members.join(repeats, "user_id", "left")
    return joined.select(*members.columns, _reasons(member_checks()).alias("reasons"))


def event_checks(table: str) -> list[tuple[str, Column]]:
    if table == "site_visits":
        cols = ["user_id", "visit_date", "webpages"]
    elif table == "web_conversions":
        cols = ["user_id", "signup_date", "conversion_type"]
    else:
        time_column = {t: c for t, _, c in EMAIL_EVENTS}[table]
        cols = ["user_id", "emails", time_column]
    checks = [(f"null_{c}", F.col(c).isNull()) for c in cols]
    if table == "web_conversions":
        t = F.lower("conversion_type")
        checks.append(("conversion_type_invalid", t.isNotNull() & ~t.isin(*CONVERSION_TYPES)))
    return checks


def annotate_events(table: str, df: DataFrame) -> DataFrame:
    return df.select("*", _reasons(event_checks(table)).alias("reasons"))


def split_clean_quarantine(annotated: DataFrame, name: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the clean rows (original columns) and the quarantined rows (with reasons)."""
    clean = annotated.where(F.size("reasons") == 0).drop("reasons")
    quarantined = annotated.where(F.size("reasons") > 0)
    return (
        store_table(clean, VALIDATION_LAYER, f"{name}_clean", root),
        store_table(quarantined, VALIDATION_LAYER, f"{name}_quarantine", root),
    )


def members_validation_job(members: DataFrame, root: str | None = None) -> DataFrame:
    """Quarantine raw user rows breaking the declared user rules; returns (user_id, reasons)."""
    _, quarantined = split_clean_quarantine(annotate_members(members), "members", root)
    return quarantined.select("user_id", "reasons")


EVENT_SOURCES: tuple[str, ...] = ("site_visits", "web_conversions") + tuple(t for t, _, _ in EMAIL_EVENTS)


def rule_failure_counts(table: str, quarantined: DataFrame) -> DataFrame:
    """Rows breaking each rule of a quarantine table (a row counts under each of its reasons)."""
    return (
        quarantined.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("failing_rows"))
        .select(F.lit(table).alias("source_table"), "reason", "failing_rows")
    )


def event_validation_job(raw: RawTables, root: str | None = None) -> DataFrame:
    """Validate the eight raw event tables; store clean and quarantine tables; count failures per rule."""
    parts = []
    for table in EVENT_SOURCES:
        _, quarantined = split_clean_quarantine(annotate_events(table, raw[table]), table, root)
        parts.append(rule_failure_counts(table, quarantined))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

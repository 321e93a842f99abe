"""Declared schemas of the twelve raw tables.

Every raw table is read under its declared ``StructType``; nothing is inferred.
Timestamps carry no time zone, so they are ``timestamp_ntz`` throughout, and all
ids are strings.  Each table also belongs to one source group (users, web, email,
marketing), the way the raw feeds arrive.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _email_schema(time_column: str) -> T.StructType:
    return _struct(("user_id", _S), ("emails", _S), (time_column, _TS))


_CAMPAIGN_METRICS = _struct(
    ("campaign_id", _S),
    ("year_month_day", _DT),
    ("impressions", _L),
    ("clicks", _L),
    ("cost", _D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "members": _struct(
        ("user_id", _S),
        ("email", _S),
        ("phone", _L),
        ("age", _L),
        ("registration_type", _S),
        ("user_bot", _B),
        ("internal_user", _L),
        ("login_duration", _D),
        ("signup_date", _TS),
        ("signup_date_new", _DT),
        ("trial_date", _TS),
        ("subscr_3m_date", _DT),
        ("subscr_12m_date", _DT),
        ("marketing_12m_subscr", _L),
    ),
    "site_visits": _struct(("user_id", _S), ("visit_date", _TS), ("webpages", _S)),
    "web_conversions": _struct(
        ("user_id", _S),
        ("signup_date", _TS),
        ("conversion_type", _S),
        ("campaign_name", _S),
        ("year_month_day", _DT),
    ),
    "email_sends": _email_schema("sent_email"),
    "email_deliveries": _email_schema("delivered_email"),
    "email_opens": _email_schema("open_email"),
    "email_clicks": _email_schema("clicked_email"),
    "email_bounces": _email_schema("bounced_email"),
    "email_spam_reports": _email_schema("spam_email"),
    "ad_campaigns": _struct(("campaign_id", _S), ("campaign_name", _S), ("campaign_status", _S)),
    "ad_performance": _CAMPAIGN_METRICS,
    "ad_costs": _CAMPAIGN_METRICS,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Source group of each raw table, as the feeds are organised upstream.
SOURCE_GROUPS: dict[str, tuple[str, ...]] = {
    "users": ("members",),
    "web": ("site_visits", "web_conversions"),
    "email": (
        "email_sends",
        "email_deliveries",
        "email_opens",
        "email_clicks",
        "email_bounces",
        "email_spam_reports",
    ),
    "marketing": ("ad_campaigns", "ad_performance", "ad_costs"),
}

# The six email event tables: raw table, status tag in the unified log, time column.
EMAIL_EVENTS: tuple[tuple[str, str, str], ...] = (
    ("email_sends", "sent", "sent_email"),
    ("email_deliveries", "delivered", "delivered_email"),
    ("email_opens", "opened", "open_email"),
    ("email_clicks", "clicked", "clicked_email"),
    ("email_bounces", "bounced", "bounced_email"),
    ("email_spam_reports", "spam", "spam_email"),
)

# The eight event tables that arrive as a stream of files.
EVENT_TABLES: tuple[str, ...] = ("site_visits", "web_conversions") + tuple(t for t, _, _ in EMAIL_EVENTS)

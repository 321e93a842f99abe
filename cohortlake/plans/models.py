"""The model graph: 12 staged models, 1 intermediate model and 5 marts.

``Models`` builds any model lazily from the raw tables (or from models supplied
by the caller, such as views already published in the session) and memoises the
DataFrame, so a mart and the quality rules over it share one logical plan.
Calling a model pulls in exactly the models it reads; there is no separate
scheduler.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ..operators import campaigns, email, staging, subscriptions, users, web
from ..sources.raw import RawTables

LAYERS: dict[str, tuple[str, ...]] = {
    "staging": staging.STAGING_MODELS,
    "intermediate": ("int_email_funnel",),
    "marts": (
        "mart_users",
        "mart_subscription_funnel",
        "mart_email_engagement",
        "mart_campaign_analytics",
        "mart_web_behavior",
    ),
}

MODEL_LAYER: dict[str, str] = {m: layer for layer, ms in LAYERS.items() for m in ms}

# Models each model reads (raw tables are not listed).
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    **{m: () for m in staging.STAGING_MODELS},
    "int_email_funnel": tuple(staging.EMAIL_MODELS),
    "mart_users": ("stg_users", "stg_conversions", "stg_visits"),
    "mart_subscription_funnel": ("stg_users", "stg_conversions"),
    "mart_email_engagement": ("stg_users", "int_email_funnel"),
    "mart_campaign_analytics": ("stg_campaigns", "stg_campaign_performance", "stg_conversions"),
    "mart_web_behavior": ("stg_users", "stg_visits", "stg_conversions"),
}

BUILD_ORDER: tuple[str, ...] = LAYERS["staging"] + LAYERS["intermediate"] + LAYERS["marts"]


class Models(Mapping[str, DataFrame]):
    """Lazily built models over one set of raw tables."""

    def __init__(self, raw: RawTables, as_of: dt.date | str = subscriptions.DEFAULT_AS_OF, given: Mapping[str, DataFrame] | None = None):
        self.raw = raw
        self.as_of = as_of
        self._built: dict[str, DataFrame] = dict(given or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self):
        return iter(BUILD_ORDER)

    def __len__(self) -> int:
        return len(BUILD_ORDER)

    def provide(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for model ``name`` (a published view or a stored table)."""
        self._built[name] = df

    def _build(self, name: str) -> DataFrame:
        if name in staging.STAGING_SOURCES:
            return staging.stage(self.raw, name)
        if name == "int_email_funnel":
            return staging.int_email_funnel({m: self[m] for m in staging.EMAIL_MODELS})
        if name == "mart_users":
            return users.mart_users(self["stg_users"], self["stg_conversions"], self["stg_visits"])
        if name == "mart_subscription_funnel":
            return subscriptions.mart_subscription_funnel(self["stg_users"], self["stg_conversions"], self.as_of)
        if name == "mart_email_engagement":
            return email.mart_email_engagement(self["stg_users"], self["int_email_funnel"])
        if name == "mart_campaign_analytics":
            return campaigns.mart_campaign_analytics(
                self["stg_campaigns"], self["stg_campaign_performance"], self["stg_conversions"]
            )
        if name == "mart_web_behavior":
            return web.mart_web_behavior(self["stg_users"], self["stg_visits"])
        raise KeyError(name)

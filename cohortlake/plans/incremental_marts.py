"""Keeping all five marts current as raw rows arrive in batches.

A batch is reduced to partial aggregates, one small table per kind, which are added to
those of earlier batches; raw rows are never read again.  Sums, minima and maxima merge
as they are.  Exact distinct counts merge because their (user, day), (user, page) and
(campaign, user) pairs are kept.  Visits before signup need single visit times, as a
signup may arrive after the visits; but a user's signup time can only become earlier, so
visits after a known signup are not kept.  Once a kind has ``MOST_PARTS`` parts they are
merged into one.

Only users whom the batch names are computed anew; their rows replace the old ones in the
user marts.  Campaign analytics, a few rows per campaign and day, are computed whole.

One row in the ``commits`` folder names the parts and mart versions that hold after a
batch.  It is written last, as one file, so all five marts change together.  A run that
stops earlier leaves only files that no commit names, and the batch is applied afresh; a
batch that a commit names is not applied again.  The tables of the catalog are then
pointed at the committed versions; a stop in between is mended by the next delivery.
Batches must be applied one at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import join_per_user, normalize_text
from ..operators import campaigns, email, staging, subscriptions, users, web
from ..sources.raw import RawTables
from ..sources.schemas import RAW_SCHEMAS
from ..sources.sinks import point_table
from .descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from .models import DEPENDENCIES, LAYERS

MOST_PARTS = 8
COMMIT_SCHEMA = "number long, batch_id string, as_of string, parts map<string, array<string>>, marts map<string, string>"


@dataclass(frozen=True)
class Merge:
    """How the partial aggregates of one kind combine; without keys, rows are kept as they are."""

    keys: tuple[str, ...] = ()
    sums: tuple[str, ...] = ()
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()

    def __call__(self, parts: DataFrame) -> DataFrame:
        if not self.keys:
            return parts
        merged = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in self.sums]
        merged += [F.min(c).alias(c) for c in self.least] + [F.max(c).alias(c) for c in self.greatest]
        return parts.groupBy(*self.keys).agg(*merged) if merged else parts.select(*self.keys).distinct()


KINDS = {
    "users": Merge(),
    "campaigns": Merge(),
    "conversions": Merge(("user_id",), ("total_conversions", "paid_conversions", "organic_conversions"), ("first_conversion_date",), ("last_campaign",)),
    "channels": Merge(("user_id",), ("paid_rows", "organic_rows"), ("first_paid_date", "first_paid_campaign", "first_organic_date")),
    "campaign_users": Merge(("campaign_name", "user_id"), ("conversions",)),
    "visits": Merge(("user_id",), ("total_visits",), ("first_visit_date", "first"), ("last_visit_date",)),
    "visit_days": Merge(("user_id", "day")),
    "visit_pages": Merge(("user_id", "webpages")),
    "early_visits": Merge(("user_id", "visit_date"), ("n_visits",)),
    "emails": Merge(("user_id", "emails"), tuple(c for _, c in email.STATUS_COUNTS), ("first_sent_date",), ("last_sent_date",)),
    "campaign_days": Merge(("campaign_id", "year_month_day"), ("daily_impressions", "daily_clicks", "daily_cost_dec", "rows")),
}


def raw_tables_of(mart: str) -> set[str]:
    """Raw tables that a mart is computed from, directly or through other models."""
    return set().union(*[{staging.STAGING_SOURCES[m]} if m in staging.STAGING_SOURCES else raw_tables_of(m) for m in DEPENDENCIES[mart]])


class IncrementalMarts:
    """The five marts after the batches applied so far, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | str = subscriptions.DEFAULT_AS_OF, schema: str = "marts"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.schema = schema
        empty = spark.createDataFrame([], COMMIT_SCHEMA)
        empty.write.mode("append").parquet(f"{self.root}/commits")

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")

    def _write(self, df: DataFrame, kind: str) -> str:
        path = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def apply(self, batch_id: str | int, batch: Mapping[str, DataFrame]) -> bool:
        """Apply one batch of raw rows (raw table name -> rows); False if it was applied before."""
        last = self.commits().orderBy(F.desc("number")).first()
        if self.commits().where(F.col("batch_id") == str(batch_id)).count():
            self._publish(last.marts)
            return False
        parts = {kind: list(last.parts[kind]) if last else [] for kind in KINDS}
        for kind, rows in self._partial_aggregates(batch, parts):
            parts[kind].append(self._write(rows, kind))
            if len(parts[kind]) >= MOST_PARTS:
                parts[kind] = [self._write(KINDS[kind](self.spark.read.parquet(*parts[kind])), kind)]

        marts = dict(last.marts) if last else {}
        named = [staging.stage(RawTables(self.spark, overrides=batch), m).select("user_id") for m, t in staging.STAGING_SOURCES.items() if t in batch and "user_id" in RAW_SCHEMAS[t].names]
        touched = self.spark.read.parquet(self._write(reduce(DataFrame.unionByName, named).distinct(), "touched")) if named else None
        for mart in LAYERS["marts"]:
            new_date = mart == "mart_subscription_funnel" and last is not None and last.as_of != str(self.as_of)
            if not last or new_date or raw_tables_of(mart) & set(batch):
                whole = mart not in marts or new_date or mart == "mart_campaign_analytics"
                marts[mart] = self._write(self._updated(mart, parts, None if whole else touched, marts.get(mart)), mart)
        commit = [((last.number if last else 0) + 1, str(batch_id), str(self.as_of), parts, marts)]
        self.spark.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._publish(marts)
        return True

    def _partial_aggregates(self, batch: Mapping[str, DataFrame], parts: dict[str, list[str]]) -> Iterable[tuple[str, DataFrame]]:
        """(kind, rows) of a batch; the first batch has all kinds, with no rows where it brings none."""
        first = not parts["users"]
        raw = RawTables(self.spark, overrides={t: batch[t] if t in batch else self.spark.createDataFrame([], RAW_SCHEMAS[t]) for t in RAW_SCHEMAS})

        def brings(*tables: str) -> bool:
            return first or any(t in batch for t in tables)

        known = F.col("user_id").isNotNull()
        if brings("members"):
            yield "users", staging.stage(raw, "stg_users")
        if brings("ad_campaigns"):
            yield "campaigns", staging.stage(raw, "stg_campaigns")
        if brings("web_conversions"):
            converted = staging.stage(raw, "stg_conversions")
            yield "conversions", users.agg_user_conversions(converted)
            yield "channels", subscriptions.agg_first_channels(converted.where(known))
            named = campaigns.filter_attributed_conversions(converted)
            yield "campaign_users", named.groupBy(normalize_text("campaign_name").alias("campaign_name"), "user_id").agg(F.count(F.lit(1)).alias("conversions"))
        if brings("site_visits"):
            visits = staging.stage(raw, "stg_visits").where(known)
            first_visits = visits.groupBy("user_id").agg(F.min(web.first_visit_struct()).alias("first"))
            yield "visits", users.agg_user_visits(visits).join(first_visits, "user_id")
            yield "visit_days", visits.select("user_id", F.to_date("visit_date").alias("day")).where("day is not null").distinct()
            yield "visit_pages", visits.select("user_id", "webpages").where("webpages is not null").distinct()
            signups = web.user_signups(self.spark.read.parquet(*parts["users"])).where(known).select("user_id", "signup_at")
            early = F.col("signup_at").isNull() | (F.col("visit_date") <= F.col("signup_at"))
            yield "early_visits", join_per_user(visits.select("user_id", "visit_date"), signups, "left").where(early).groupBy("user_id", "visit_date").agg(F.count(F.lit(1)).alias("n_visits"))
        if brings(*[t for t, _, _ in staging.EMAIL_MODELS.values()]):
            yield "emails", email.agg_email_pivot(staging.int_email_funnel({m: staging.stage(raw, m) for m in staging.EMAIL_MODELS}).where(known))
        if brings("ad_performance"):
            yield "campaign_days", campaigns.agg_campaign_daily(staging.stage(raw, "stg_campaign_performance"))

    def _updated(self, mart: str, parts: dict[str, list[str]], touched: DataFrame | None, old: str | None) -> DataFrame:
        """The mart after a batch: computed for the ``touched`` users, or for all without them."""

        def state(kind: str) -> DataFrame:
            rows = self.spark.read.parquet(*parts[kind])
            return KINDS[kind](rows if touched is None else _of(rows, touched, "left_semi"))

        if mart == "mart_campaign_analytics":
            attributed = state("campaign_users").groupBy("campaign_name").agg(
                F.sum("conversions").alias("total_conversions"), F.count("user_id").alias("unique_users_converted")
            )
            return campaigns.analytics_from_aggregates(state("campaigns"), state("campaign_days"), attributed)
        people = state("users")
        if mart == "mart_users":
            new = users.profile_from_aggregates(people, state("conversions"), state("visits").drop("first"))
        elif mart == "mart_subscription_funnel":
            new = subscriptions.funnel_from_channels(people.join(state("channels"), "user_id", "left"), self.as_of)
        elif mart == "mart_email_engagement":
            new = email.engagement_from_counts(people, state("emails"))
        else:
            before = state("early_visits").join(web.user_signups(people), "user_id").where("visit_date <= signup_at").groupBy("user_id")
            days = state("visit_days").groupBy("user_id").agg(F.count("day").alias("unique_visit_days"))
            pages = state("visit_pages").groupBy("user_id").agg(F.count("webpages").alias("unique_pages_visited"))
            new = web.behavior_from_aggregates(
                people,
                # Visits without a page or time leave no pair, which counts as none.
                state("visits").join(days, "user_id", "left").join(pages, "user_id", "left").na.fill(0, ["unique_visit_days", "unique_pages_visited"]),
                before.agg((F.sum("n_visits") * F.max("copies")).alias("visits_before_signup"), F.max("visit_date").alias("last_visit_before_signup")),
            )
        return new if touched is None else _of(self.spark.read.parquet(old), touched, "left_anti").unionByName(new)

    def _publish(self, marts: Mapping[str, str]) -> None:
        for mart, path in marts.items():
            point_table(self.spark, self.schema, mart, path, MODEL_DESCRIPTIONS[mart], COLUMN_DESCRIPTIONS[mart])

    def current(self) -> dict[str, DataFrame]:
        """The five marts as the last commit names them."""
        last = self.commits().orderBy(F.desc("number")).first()
        if last is None:
            raise RuntimeError("no batch has been applied yet")
        return {mart: self.spark.read.parquet(path) for mart, path in last.marts.items()}


def _of(rows: DataFrame, touched: DataFrame, how: str) -> DataFrame:
    """Rows of the ``touched`` users (``left_semi``) or of all others (``left_anti``)."""
    ids = touched.select(F.col("user_id").alias("touched_id"))
    return rows.join(ids, F.col("user_id").eqNullSafe(F.col("touched_id")), how)


def control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Per mart and column: non-null rows, and the sum of the values of number columns."""

    def totals(name: str, mart: DataFrame) -> DataFrame:
        columns = mart.dtypes
        sums = mart.agg(
            *[F.count(c).alias(f"filled_{c}") for c, _ in columns], *[F.sum(c).cast("double").alias(f"total_{c}") for c, t in columns if t in ("bigint", "double")]
        )
        rows = [
            F.struct(
                F.lit(name).alias("model"),
                F.lit(c).alias("column_name"),
                F.col(f"filled_{c}").alias("filled_rows"),
                (F.col(f"total_{c}") if t in ("bigint", "double") else F.lit(None).cast("double")).alias("total"),
            )
            for c, t in columns
        ]
        return sums.select(F.inline(F.array(*rows)))

    return reduce(DataFrame.unionByName, [totals(name, marts[name]) for name in LAYERS["marts"]])


def incremental_build(
    spark: SparkSession, batches: Iterable[tuple[str | int, Mapping[str, DataFrame]]], root: str, as_of: dt.date | str = subscriptions.DEFAULT_AS_OF
) -> DataFrame:
    """Apply the batches in the order of their delivery; returns the control totals of the five marts."""
    marts = IncrementalMarts(spark, root, as_of)
    for batch_id, batch in batches:
        marts.apply(batch_id, batch)
    return control_totals(marts.current())

"""Streaming jobs over raw event files as they land.

Each event table lands as a sequence of Parquet files under
``<landing_dir>/<table>/``, read with its declared schema.  A run takes all files
that landed since the last one as one micro-batch, unless ``max_files_per_trigger``
limits it.  The jobs reduce each micro-batch to partial aggregates kept in a
``PartialLog`` under ``work_dir``; the final result merges them, so it equals the
batch result over the whole table whatever the arrival order, micro-batch sizes or
restarts.  Only the daily campaign metrics, a few rows per campaign, are kept in
Structured Streaming state and published through an ``UpsertLog``.

Exact distinct counts don't merge, so the partial aggregates have the grain that
makes them exact (for example one row per campaign and user); the distinct count is
a batch roll-up of them.  The grain spreads a hot campaign or page over many keys
instead of one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import day_diff, epoch_micros, hour_start, money, normalize_text
from ..operators.staging import EMAIL_MODELS, stg_campaign_metrics, stg_email_events
from ..operators.validation import annotate_events
from ..plans.incremental_marts import Merge
from ..sources.schemas import RAW_SCHEMAS
from .state import PartialLog, UpsertLog, run_to_completion


def read_event_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}")


def _maintain(aggregated: DataFrame, keys: list[str], work_dir: str, name: str) -> UpsertLog:
    log = UpsertLog(f"{work_dir}/{name}/log", keys)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(log.write_batch)
    run_to_completion(writer, f"{work_dir}/{name}/checkpoint")
    return log


def _reduce(events: DataFrame, partial: Callable[[DataFrame], DataFrame], merge: Merge, work_dir: str, name: str) -> DataFrame:
    """Keep the ``partial`` aggregates of every micro-batch of ``events``; returns those of all micro-batches so far, merged."""
    log = PartialLog(f"{work_dir}/{name}/log", merge)
    writer = events.writeStream.foreachBatch(lambda rows, batch_id: log.write_batch(partial(rows), batch_id))
    run_to_completion(writer, f"{work_dir}/{name}/checkpoint")
    return log.merged(events.sparkSession)


def _counted(*keys: str) -> tuple[Callable[[DataFrame], DataFrame], Merge]:
    """Rows per key as ``n``, and how they merge."""
    return lambda rows: rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), Merge(keys, ("n",))


def stream_visit_user_summary(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user id: visits, distinct days and pages, first and last visit, span in days."""
    visits = read_event_stream(spark, landing_dir, "site_visits", max_files_per_trigger)

    def per_day_and_page(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", F.to_date("visit_date").alias("day"), "webpages").agg(
            F.count(F.lit(1)).alias("n"), F.min("visit_date").alias("lo"), F.max("visit_date").alias("hi")
        )

    # Days and pages are counted apart: distinct counts over one grouping would repeat every row for each of them.
    rows = _reduce(visits, per_day_and_page, Merge(), work_dir, "visit_user_summary")
    per_day = rows.groupBy("user_id", "day").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    summary = per_day.groupBy("user_id").agg(
        F.sum("n").alias("total_visits"),
        F.count("day").alias("unique_visit_days"),
        F.min("lo").alias("first_visit_date"),
        F.max("hi").alias("last_visit_date"),
    )
    pages = rows.select(F.col("user_id").alias("_id"), "webpages").distinct().groupBy("_id").agg(F.count("webpages").alias("unique_pages_visited"))
    return summary.join(pages.hint("merge"), F.col("user_id").eqNullSafe(F.col("_id"))).select(
        "user_id",
        "total_visits",
        "unique_visit_days",
        "unique_pages_visited",
        "first_visit_date",
        "last_visit_date",
        day_diff("last_visit_date", "first_visit_date").alias("days_between_first_last_visit"),
    )


def _email_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    parts = []
    for _, (table, status, time_column) in EMAIL_MODELS.items():
        staged = stg_email_events(read_event_stream(spark, landing_dir, table, max_files_per_trigger), time_column)
        parts.append(
            staged.select("user_id", "emails", F.lit(status).alias("email_status"), F.to_date(time_column).alias("event_date"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_email_engagement_counts(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user id and staged campaign: events per status, first and last send date."""
    from ..operators.email import STATUS_COUNTS, agg_email_pivot

    events = _email_stream(spark, landing_dir, max_files_per_trigger)
    merge = Merge(("user_id", "email_campaign"), tuple(c for _, c in STATUS_COUNTS), ("first_sent_date",), ("last_sent_date",))
    return _reduce(events, lambda rows: agg_email_pivot(rows).withColumnRenamed("emails", "email_campaign"), merge, work_dir, "email_engagement_counts")


def stream_campaign_daily_metrics(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per campaign id and day: summed metrics (cost exact from cents) and row count; late rows fold in."""
    feed = stg_campaign_metrics(read_event_stream(spark, landing_dir, "ad_performance", max_files_per_trigger))
    state = feed.groupBy("campaign_id", "year_month_day").agg(
        F.sum("impressions").alias("daily_impressions"),
        F.sum("clicks").alias("daily_clicks"),
        F.sum(money("cost")).alias("cost_dec"),
        F.count(F.lit(1)).alias("rows"),
    )
    log = _maintain(state, ["campaign_id", "year_month_day"], work_dir, "campaign_daily_metrics")
    return log.latest(spark).select(
        "campaign_id",
        "year_month_day",
        "daily_impressions",
        "daily_clicks",
        F.col("cost_dec").cast("double").alias("daily_cost"),
        "rows",
    )


def stream_campaign_conversions(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per normalised campaign name: conversions and exact distinct converting users."""
    conv = read_event_stream(spark, landing_dir, "web_conversions", max_files_per_trigger)
    named = conv.where(F.col("campaign_name").isNotNull()).select(normalize_text("campaign_name").alias("campaign_name"), "user_id")
    return _reduce(named, *_counted("campaign_name", "user_id"), work_dir, "campaign_conversions").groupBy("campaign_name").agg(
        F.sum("n").alias("total_conversions"), F.count("user_id").alias("unique_users_converted")
    )


def stream_hourly_page_traffic(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per hour and page value: visits and distinct visitors; late rows still count in their hour."""
    visits = read_event_stream(spark, landing_dir, "site_visits", max_files_per_trigger)
    timed = visits.where(F.col("visit_date").isNotNull()).select(hour_start("visit_date").alias("hour_start"), "webpages", "user_id")
    return _reduce(timed, *_counted("hour_start", "webpages", "user_id"), work_dir, "hourly_page_traffic").groupBy("hour_start", "webpages").agg(
        F.sum("n").alias("visits"), F.count("user_id").alias("unique_visitors")
    )


def utc_instant(ts: str) -> Column:
    """The zone-free timestamp read as a UTC instant, computed without the session time zone."""
    return F.timestamp_micros(epoch_micros(ts))


def stream_hourly_traffic_watermarked(
    spark: SparkSession, landing_dir: str, work_dir: str, lateness: str = "2 hours", max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Hourly visit counts, each hour emitted once after the lateness bound; later rows are dropped.

    Uses event-time windows with a watermark in append mode and Spark's file sink,
    which records committed micro-batches itself (exactly once).
    """
    visits = read_event_stream(spark, landing_dir, "site_visits", max_files_per_trigger)
    timed = visits.where(F.col("visit_date").isNotNull()).select("visit_date", utc_instant("visit_date").alias("event_time"))
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), hour_start("visit_date").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .select("hour_start", "visits")
    )
    out = f"{work_dir}/hourly_traffic_watermarked/table"
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out)
    run_to_completion(writer, f"{work_dir}/hourly_traffic_watermarked/checkpoint")
    return spark.read.parquet(out)


def stream_raw_event_ingest(
    spark: SparkSession, landing_dir: str, work_dir: str, tables: tuple[str, ...], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate landing event files and append clean and quarantined rows exactly once per table.

    Each micro-batch of a table is written to ``batch=<id>`` folders of its clean
    and quarantine tables with overwrite, so a replayed micro-batch replaces its
    own output.  The tables are ingested side by side, so small ones don't hold up
    the others.  Returns rows read, clean and quarantined per table.
    """

    def ingest(table: str) -> DataFrame:
        annotated = annotate_events(table, read_event_stream(spark, landing_dir, table, max_files_per_trigger))
        base = f"{work_dir}/raw_event_ingest/{table}"

        def write(df: DataFrame, batch_id: int, base: str = base) -> None:
            df.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{base}/clean/batch={batch_id}")
            df.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")

        run_to_completion(annotated.writeStream.foreachBatch(write), f"{base}/checkpoint")
        flags = (
            spark.read.parquet(f"{base}/clean").select(F.lit(0).alias("q"))
            .unionByName(spark.read.parquet(f"{base}/quarantine").select(F.lit(1).alias("q")))
        )
        return flags.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("q") == 0).alias("rows_clean"),
            F.count_if(F.col("q") == 1).alias("rows_quarantined"),
        ).select(F.lit(table).alias("source_table"), "rows_read", "rows_clean", "rows_quarantined")

    with ThreadPoolExecutor(len(tables)) as pool:
        counts = list(pool.map(ingest, tables))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out

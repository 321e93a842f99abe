"""Keeping the user profile mart current as raw rows arrive in batches.

State is kept under a state root in Parquet tables partitioned by a hash bucket
of ``user_id``:

* ``users``: staged user rows, appended per batch (``batch=<id>/bucket=<k>``);
* ``conversions`` and ``visits``: per-user aggregates (sums, minima, maxima are
  mergeable, so no event is ever re-read);
* ``mart``: the user profile mart;
* ``applied``: the log of applied batch ids.

A batch touches only the buckets of the user ids it contains.  For each state
table the touched buckets are merged with the batch and rewritten with dynamic
partition overwrite; every other bucket is left alone, so a batch costs in
proportion to the buckets it touches, not to the whole state.  Each rewritten
bucket carries the id of the batch that produced it: a rerun after a stop skips
buckets that already carry the batch id, so no batch is merged twice, and a
batch id found in the applied log is skipped entirely (a replay changes
nothing).  Merged buckets are first written to a per-batch staging folder and
then copied into the state table, so a table is never read and overwritten by
the same job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import staging, users

APPLIED_SCHEMA = "batch_id bigint"
DEFAULT_BUCKETS = 64


class IncrementalUserMart:
    """The user profile mart maintained over batches under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str, n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.n_buckets = n_buckets

    # -- storage helpers -------------------------------------------------------------

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _bucket(self, column: str = "user_id"):
        return F.pmod(F.xxhash64(F.col(column)), F.lit(self.n_buckets)).cast("int")

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(table))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def applied_batches(self) -> list[int]:
        log = self._read("applied")
        return [] if log is None else sorted({int(r.batch_id) for r in log.collect()})

    def _done_buckets(self, table: str, buckets: list[int], batch_id: int) -> set[int]:
        current = self._read(table)
        if current is None:
            return set()
        rows = current.where(F.col("bucket").isin(buckets) & (F.col("applied_batch") == batch_id)).select("bucket").distinct()
        return {int(r.bucket) for r in rows.collect()}

    def _replace_buckets(self, table: str, merged: DataFrame, batch_id: int) -> None:
        staged = f"{self.root}/staging/batch={batch_id}/{table}"
        # One task per bucket, so each bucket is written as one file instead of one per shuffle partition.
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(staged)
        (
            self.spark.read.parquet(staged)
            .repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self._path(table))
        )

    # -- one batch -------------------------------------------------------------------

    def _merge_aggregate(self, table: str, new_agg: DataFrame, merge, batch_id: int) -> None:
        new_agg = new_agg.withColumn("bucket", self._bucket())
        buckets = sorted({int(r.bucket) for r in new_agg.select("bucket").distinct().collect()})
        done = self._done_buckets(table, buckets, batch_id)
        pending = [b for b in buckets if b not in done]
        if not pending:
            return
        parts = new_agg.where(F.col("bucket").isin(pending)).drop("bucket")
        old = self._read(table)
        if old is not None:
            parts = old.where(F.col("bucket").isin(pending)).drop("bucket", "applied_batch").unionByName(parts)
        merged = merge(parts).withColumn("bucket", self._bucket()).withColumn("applied_batch", F.lit(batch_id))
        self._replace_buckets(table, merged, batch_id)

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> bool:
        """Apply one batch of raw rows (keys ``members``, ``web_conversions``, ``site_visits``).

        Returns False when the batch was applied before.  Batch ids must increase.
        """
        applied = self.applied_batches()
        if batch_id in applied:
            return False
        if applied and batch_id < applied[-1]:
            raise ValueError(f"batch {batch_id} arrives after batch {applied[-1]}")

        touched = (
            batch["members"].select("user_id")
            .unionByName(batch["web_conversions"].select("user_id"))
            .unionByName(batch["site_visits"].select("user_id"))
            .where(F.col("user_id").isNotNull())
            .distinct()
            .withColumn("bucket", self._bucket())
        )
        buckets = sorted({int(r.bucket) for r in touched.select("bucket").distinct().collect()})
        if buckets:
            staging.stg_users(batch["members"]).withColumn("bucket", self._bucket()).repartition("bucket").write.mode(
                "overwrite"
            ).partitionBy("bucket").parquet(f"{self._path('users')}/batch={batch_id}")
            self._merge_aggregate(
                "conversions", users.agg_user_conversions(staging.stg_conversions(batch["web_conversions"])),
                users.merge_user_conversions, batch_id,
            )
            self._merge_aggregate(
                "visits", users.agg_user_visits(staging.stg_visits(batch["site_visits"])), users.merge_user_visits, batch_id
            )
            done = self._done_buckets("mart", buckets, batch_id)
            pending = [b for b in buckets if b not in done]
            if pending:
                self._rebuild_mart_buckets(touched.where(F.col("bucket").isin(pending)).drop("bucket"), pending, batch_id)
        self.spark.createDataFrame([(batch_id,)], APPLIED_SCHEMA).write.mode("append").parquet(self._path("applied"))
        return True

    def _rebuild_mart_buckets(self, touched: DataFrame, buckets: list[int], batch_id: int) -> None:
        def state(table: str) -> DataFrame:
            df = self._read(table)
            return df.where(F.col("bucket").isin(buckets)).drop("bucket", "applied_batch", "batch")

        user_rows = self._read("users").where(F.col("bucket").isin(buckets)).drop("bucket", "batch")
        conv = self._read("conversions")
        vis = self._read("visits")
        empty_conv = users.agg_user_conversions(staging.stg_conversions(self.spark.createDataFrame([], _raw_schema("web_conversions"))))
        empty_vis = users.agg_user_visits(staging.stg_visits(self.spark.createDataFrame([], _raw_schema("site_visits"))))
        recomputed = users.profile_from_aggregates(
            user_rows.join(touched, "user_id", "left_semi"),
            state("conversions") if conv is not None else empty_conv,
            state("visits") if vis is not None else empty_vis,
        )
        old = self._read("mart")
        kept = None
        if old is not None:
            kept = old.where(F.col("bucket").isin(buckets)).drop("bucket", "applied_batch").join(touched, "user_id", "left_anti")
        rows = recomputed if kept is None else kept.unionByName(recomputed)
        merged = rows.withColumn("bucket", self._bucket()).withColumn("applied_batch", F.lit(batch_id))
        self._replace_buckets("mart", merged, batch_id)

    def current(self) -> DataFrame:
        """The stored mart after the last applied batch."""
        mart = self._read("mart")
        if mart is None:
            raise RuntimeError("no batch has been applied yet")
        return mart.drop("bucket", "applied_batch")


def _raw_schema(table: str):
    from ..sources.schemas import RAW_SCHEMAS

    return RAW_SCHEMAS[table]


def mart_users_incremental(spark: SparkSession, batches: list[tuple[int, Mapping[str, DataFrame]]], state_root: str) -> DataFrame:
    """Apply the batches in order (replays are skipped) and return the current mart."""
    mart = IncrementalUserMart(spark, state_root)
    for batch_id, batch in batches:
        mart.apply(batch_id, batch)
    return mart.current()

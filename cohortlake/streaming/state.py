"""Exactly-once output for streaming aggregations.

``PartialLog`` keeps the partial aggregates of every micro-batch and merges them when
read, so no state is held between micro-batches.  ``UpsertLog`` keeps the values of
aggregates that Structured Streaming holds in its state.

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys whose
aggregate changed, with their full current values.  ``UpsertLog`` writes each
micro-batch to its own folder ``batch=<id>`` with overwrite, so a micro-batch
replayed after a restart rewrites the same folder instead of appending twice.
Reading picks, per key, the row of the latest micro-batch.  Together with the
query's checkpoint (source offsets and aggregation state) this gives results
that neither lose nor double count rows across stops and restarts.

The log grows with every micro-batch, so ``compact`` writes the current value of
every key as a snapshot ``upto=<id>``; reading then takes the newest complete
snapshot plus only the micro-batches after it (partition pruning on ``batch``).
A snapshot is marked complete by a small marker table written after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.incremental_marts import Merge


class PartialLog:
    """Partial aggregates in one folder per micro-batch; a replayed micro-batch overwrites its own."""

    def __init__(self, path: str, merge: Merge):
        self.path = path.rstrip("/")
        self.merge = merge

    def write_batch(self, partial: DataFrame, batch_id: int) -> None:
        partial.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def merged(self, spark: SparkSession) -> DataFrame:
        """The aggregates over all micro-batches."""
        return self.merge(spark.read.parquet(self.path).drop("batch"))


class UpsertLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    @property
    def _snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        try:
            marks = spark.read.parquet(f"{self._snapshots}/complete").agg(F.max("upto").alias("upto")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        return None if marks is None or marks.upto is None else int(marks.upto)

    def latest(self, spark: SparkSession) -> DataFrame:
        """Current value of every key (each key appears at most once per micro-batch)."""
        log = spark.read.parquet(self.path)
        upto = self._latest_snapshot(spark)
        if upto is not None:
            snapshot = spark.read.parquet(f"{self._snapshots}/upto={upto}").withColumn("batch", F.lit(upto))
            log = snapshot.unionByName(log.where(F.col("batch") > upto))
        w = Window.partitionBy(*[F.col(k) for k in self.keys]).orderBy(F.col("batch").desc())
        return log.select("*", F.row_number().over(w).alias("_rn")).where("_rn = 1").drop("_rn", "batch")

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current value of every key as a snapshot; returns the batch id it covers."""
        upto = spark.read.parquet(self.path).agg(F.max("batch").alias("b")).first().b
        if upto is None:
            return None
        current = self.latest(spark)
        current.write.mode("overwrite").parquet(f"{self._snapshots}/upto={upto}")
        spark.createDataFrame([(int(upto),)], "upto bigint").write.mode("append").parquet(f"{self._snapshots}/complete")
        return int(upto)


def run_to_completion(query_builder, checkpoint: str):
    """Start a query over everything available now, wait for it, and return it.

    ``query_builder`` is a ``DataStreamWriter`` without trigger and checkpoint.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

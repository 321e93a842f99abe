"""Groups of users who behave alike, found by k-means over activity counts and funnel stage."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.subscriptions import funnel_stage
from ..sources.sinks import store_table
from .scoring import ML_LAYER, SEED

COUNTS = ("visits", "conversions", "opens", "clicks")


def segment_features(users: DataFrame, visits: DataFrame, conversions: DataFrame, opens: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per distinct user: numbers of events, and the funnel stage from 1 (signup) to 4 (yearly plan)."""
    people = users.dropDuplicates(["user_id"]).select("user_id", F.substring(funnel_stage(), 1, 1).cast("double").alias("stage"))
    counts = [events.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)) for events, name in zip((visits, conversions, opens, clicks), COUNTS, strict=True)]
    return reduce(lambda left, right: left.join(right, "user_id", "left"), counts, people).fillna(0, list(COUNTS))


def user_segments(features: DataFrame, segments: int = 6) -> DataFrame:
    """(user_id, segment, and the features) with segments from 1.

    If users differ in no more ways than there are segments, each way is a segment.
    Counts enter as ln(1 + n), and every feature is shifted and scaled to mean 0 and deviation 1;
    one that is the same for all users has no weight.  Without users the result is empty.
    """
    raw = {name: F.log1p(name) for name in COUNTS} | {"stage": F.col("stage")}
    columns = [*COUNTS, "stage"]
    ways = features.select(columns).distinct().limit(segments + 1).collect()
    if 0 < len(ways) <= segments:
        numbered = features.sparkSession.createDataFrame([(*way, i) for i, way in enumerate(sorted(ways), 1)], features.select(columns).schema.add("segment", "long"))
        return features.join(F.broadcast(numbered), columns).select("user_id", "segment", *columns)
    sizes = features.agg(*[F.avg(c).alias(f"mean_{n}") for n, c in raw.items()], *[F.stddev_pop(c).alias(f"sd_{n}") for n, c in raw.items()]).first()
    if sizes["mean_stage"] is None:
        return features.select("user_id", F.lit(1).cast("bigint").alias("segment"), *columns)
    scaled = [((c - sizes[f"mean_{n}"]) / sizes[f"sd_{n}"] if sizes[f"sd_{n}"] > 1e-12 else F.lit(0.0)).alias(f"scaled_{n}") for n, c in raw.items()]
    vectors = VectorAssembler(inputCols=[f"scaled_{n}" for n in raw], outputCol="features").transform(features.select("*", *scaled))
    model = KMeans(k=segments, seed=SEED, initSteps=5, maxIter=200, tol=1e-6).fit(vectors)
    return model.transform(vectors).select("user_id", (F.col("prediction") + 1).cast("bigint").alias("segment"), *columns)


def store_user_segments(features: DataFrame) -> DataFrame:
    """(user_id, segment), with users and mean features of every segment stored as ``ml.user_segment_profiles``.

    The features are stored first, because the clustering reads them many times.
    """
    placed = store_table(user_segments(store_table(features, ML_LAYER, "user_segment_features")), ML_LAYER, "user_segments")
    profiles = placed.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), *[F.avg(n).alias(f"mean_{n}") for n in (*COUNTS, "stage")])
    store_table(profiles, ML_LAYER, "user_segment_profiles")
    return placed.select("user_id", "segment")

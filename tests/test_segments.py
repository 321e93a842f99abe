"""User segments: every user in one, near the centre of their own, and apart from the others."""

from __future__ import annotations

import numpy as np

from cohortlake import jobs
from cohortlake.ml import segments


def test_segments_are_compact(spark, data_root):
    placed = jobs.user_segments(spark, f"{data_root}/sf0.01").toPandas()
    features = spark.table("ml.user_segment_features").toPandas()
    assert sorted(placed.user_id) == sorted(features.user_id) and placed.user_id.is_unique
    rows = placed.merge(features, on="user_id")
    x = np.column_stack([*[np.log1p(rows[c]) for c in segments.COUNTS], rows.stage])
    x = (x - x.mean(0)) / x.std(0)
    own = rows.segment.to_numpy() - 1
    assert set(own) == set(range(6))
    centres = np.array([x[own == k].mean(0) for k in range(6)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    assert (distance.argmin(1) != own).mean() <= 0.01
    assert distance[np.arange(len(x)), own].sum() <= 0.45 * (x**2).sum()
    profiles = spark.table("ml.user_segment_profiles").toPandas()
    assert profiles.users.sum() == len(placed)


def test_few_and_no_users(spark):
    # Made-up counts; the stage is the same for all.
    few = spark.createDataFrame([("1", 0, 0, 0, 0, 1.0), ("2", 9, 1, 0, 0, 1.0)], "user_id string, visits long, conversions long, opens long, clicks long, stage double")
    assert len({r.segment for r in segments.user_segments(few).collect()}) == 2
    assert segments.user_segments(few.limit(0)).count() == 0

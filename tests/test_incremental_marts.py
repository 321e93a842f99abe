"""The incremental marts against a build over all rows, for several splits, replays and stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlake.plans import incremental_marts
from cohortlake.plans.incremental_marts import IncrementalMarts, control_totals, incremental_build
from cohortlake.plans.models import LAYERS, Models
from cohortlake.sources.raw import RawTables, read_raw
from cohortlake.sources.schemas import RAW_SCHEMAS
from cohortlake.sources.sinks import new_work_dir

TABLES = [t for t in RAW_SCHEMAS if t != "ad_costs"]


def _part(spark, source, keep):
    return {t: read_raw(spark, source, t).where(keep(F.pmod(F.xxhash64(*RAW_SCHEMAS[t].names), F.lit(10)))) for t in TABLES}


def _assert_whole(spark, source, got):
    want = Models(RawTables(spark, source))
    for name in LAYERS["marts"]:
        assert got[name].dtypes == want[name].dtypes
        assert got[name].exceptAll(want[name]).count() == 0 and want[name].exceptAll(got[name]).count() == 0, name


def test_any_split_equals_a_whole_build(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(incremental_marts, "MOST_PARTS", 3)
    root = new_work_dir(spark, "incremental-marts")
    marts = IncrementalMarts(spark, root)
    # visits first and users last, so that signups arrive after the visits before them
    early = _part(spark, odd_dir, lambda n: n < 6)
    assert marts.apply("visits", {"site_visits": early["site_visits"], "email_opens": early["email_opens"]})
    assert marts.apply("rest", {t: df for t, df in early.items() if t not in ("site_visits", "email_opens")})

    late = _part(spark, odd_dir, lambda n: n >= 6)
    write, written = marts._write, []

    def stop_before_the_last_mart(df, kind):
        if kind == "mart_web_behavior":
            raise InterruptedError("made up for the test")
        written.append(kind)
        return write(df, kind)

    marts._write = stop_before_the_last_mart
    with pytest.raises(InterruptedError):
        marts.apply("late", late)
    assert "mart_users" in written and marts.commits().count() == 2
    resumed = IncrementalMarts(spark, root)
    assert resumed.apply("late", late) and not resumed.apply("late", late) and not resumed.apply("visits", early)
    _assert_whole(spark, odd_dir, resumed.current())
    _assert_whole(spark, odd_dir, {name: spark.table(f"marts.{name}") for name in LAYERS["marts"]})


def test_control_totals(spark, sf_small):
    batches = [("all", _part(spark, sf_small, lambda n: n >= 0)), ("none", {"members": read_raw(spark, sf_small, "members").limit(0)})]
    got = {(r.model, r.column_name): (r.filled_rows, r.total) for r in incremental_build(spark, batches, new_work_dir(spark, "incremental-marts")).collect()}
    want = {(r.model, r.column_name): (r.filled_rows, r.total) for r in control_totals(Models(RawTables(spark, sf_small))).collect()}
    assert got == {key: (rows, total if total is None else pytest.approx(total)) for key, (rows, total) in want.items()}
    users = Models(RawTables(spark, sf_small))["mart_users"]
    assert got["mart_users", "total_visits"] == (users.count(), users.agg(F.sum("total_visits")).first()[0])
    assert got["mart_users", "email"][1] is None and len(got) == 94

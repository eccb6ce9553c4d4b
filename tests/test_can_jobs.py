"""Whole-log behaviour of the CAN jobs: copies of lines, long logs, long gaps and cleaning up."""

import datetime as dt
import os

import pytest

from voltline.operators import can, timeseries
from voltline.plans import can as can_plans
from voltline.session import delete_own_dir, run_dir, shared_dir


def test_head_counts_each_line_once(spark):
    rows = [("long", i, f"line {i}") for i in range(12_000)] + [("short", i, "x") for i in range(5)]
    df = spark.createDataFrame(rows + rows[:7_000] + rows[-2:], "log_id string, seq long, line string")
    got = [tuple(r) for r in can.head_per_log(df).select("log_id", "seq", "rank").collect()]
    assert sorted(got) == [("long", i, i + 1) for i in range(10_000)] + [("short", i, i + 1) for i in range(5)]


def test_lines_loaded_twice_change_nothing(spark, small_dir):
    once, twice = (can_plans.CanDiagnosis(spark, small_dir, dt.datetime(2026, 3, 1)) for _ in range(2))
    twice.lines = twice.lines.union(twice.lines)
    assert sorted(map(str, once.diagnosis.collect())) == sorted(map(str, twice.diagnosis.collect()))
    written = [sorted(map(str, j.archive(j.diagnosis, run_dir(spark, "archive-copies")).collect())) for j in (once, twice)]
    assert written[0] == written[1] and written[0]


def _merged(spark, *readings):
    rows = [("log", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s), "a", float(v), None, False) for s, v in readings]
    return spark.createDataFrame(rows, "log_id string, ts timestamp, signal string, value double, label string, categorical boolean")


def test_every_second_of_a_gap_is_filled(spark):
    low, high = -20_000, 50_000
    rows = timeseries.resample_seconds(_merged(spark, (low, 0), (high, high - low))).selectExpr("unix_seconds(second) s", "value").collect()
    assert sorted((r["s"], round(r["value"], 6)) for r in rows) == [(s, s - low) for s in range(low + 1, high + 1)]


def test_a_gap_of_years_is_spread_over_rows(spark):
    year = 365 * 86_400
    assert timeseries.resample_seconds(_merged(spark, (0, 1), (2 * year, 1))).count() == 2 * year


def test_repeats_at_other_times_can_stay(spark):
    value = [dict(signal="a", value=1.0, label=None)]
    times = [dt.datetime(2026, 3, 1, 0, 0, s) for s in (1, 1, 2)]
    df = spark.createDataFrame(
        [("log", i, t, 5, value) for i, t in enumerate(times)],
        "log_id string, seq long, ts timestamp, frame_id long, decoded array<struct<signal:string,value:double,label:string>>",
    )
    assert [r["seq"] for r in timeseries.dedup_frames(df).collect()] == [0]
    assert sorted(r["seq"] for r in timeseries.dedup_frames(df, same_time=True).collect()) == [0, 2]


def test_diagnosis_leaves_only_its_results(spark, small_dir):
    before = set(os.listdir(shared_dir(spark)))
    assert can_plans.can_diagnosis_job(spark, small_dir).count()
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark))) - before}
    assert left == {"can-diagnosis", "can-archive"}


def test_only_own_folders_are_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        delete_own_dir(spark, str(tmp_path))
    assert tmp_path.exists()

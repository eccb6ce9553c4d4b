import datetime as dt

from pyspark.sql import functions as F

from voltline.operators import features, timeseries

T0 = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _secs(ts):
    ts = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return (ts - T0).total_seconds()


def _decoded(spark, frames):
    """frames: (seq, seconds after T0, frame_id, [(signal, value, label, categorical)])"""
    rows = []
    for seq, sec, fid, sigs in frames:
        rows.append(("log", seq, T0 + dt.timedelta(seconds=sec), fid,
                     [dict(signal=s, categorical=c, is_float=False, start=0, value=v, label=lab) for s, v, lab, c in sigs]))
    schema = ("log_id string, seq bigint, ts timestamp, frame_id bigint, "
              "decoded array<struct<signal:string,categorical:boolean,is_float:boolean,start:int,value:double,label:string>>")
    return spark.createDataFrame(rows, schema)


def test_resample_worked_example(spark):
    frames = [
        (1, 0.5, 10, [("a", 0.0, None, False)]),
        (2, 1.5, 11, [("b", 7.0, None, False)]),
        (3, 2.5, 10, [("a", 20.0, None, False)]),
        (4, 3.5, 10, [("a", 0.0, None, False)]),
    ]
    kept = timeseries.dedup_frames(_decoded(spark, frames))
    assert sorted(r["seq"] for r in kept.collect()) == [1, 2, 3]
    from voltline.operators.can import signal_rows

    merged = timeseries.merge_by_millisecond(signal_rows(kept))
    out = timeseries.resample_seconds(merged)
    got = {(int(_secs(r["second"])), r["feature"]): r["value"] for r in out.collect()}
    assert got == {(1, "a"): 5.0, (1, "b"): 7.0, (2, "a"): 15.0, (2, "b"): 7.0}


def test_dedup_ignores_time_and_compares_labels(spark):
    frames = [
        (1, 0.0, 5, [("x", 1.0, "on", True)]),
        (2, 1.0, 5, [("x", 1.0, "off", True)]),
        (3, 2.0, 5, [("x", 1.0, "on", True)]),
        (4, 3.0, 6, [("x", 1.0, "on", True)]),
        (5, 4.0, 5, [("x", None, None, True)]),
        (6, 5.0, 5, [("x", None, None, True)]),
    ]
    kept = timeseries.dedup_frames(_decoded(spark, frames))
    assert sorted(r["seq"] for r in kept.collect()) == [1, 2, 4, 5]


def test_interpolate_milliseconds_against_numpy(spark):
    import numpy as np

    frames = [
        (1, 0.0, 10, [("a", 1.0, None, False)]),
        (2, 0.004, 11, [("b", 3.0, None, False)]),
        (3, 0.010, 10, [("a", 11.0, None, False)]),
        (4, 0.013, 11, [("b", -3.0, None, False)]),
    ]
    from voltline.operators.can import signal_rows

    merged = timeseries.merge_by_millisecond(signal_rows(_decoded(spark, frames)))
    out = timeseries.interpolate_milliseconds(merged)
    got = {}
    for r in out.collect():
        got.setdefault(r["feature"], {})[round(_secs(r["ts"]) * 1000)] = r["value"]
    grid = np.arange(0, 14)
    want_a = np.interp(grid, [0, 10], [1.0, 11.0])
    want_b = np.interp(grid, [4, 13], [3.0, -3.0])
    assert [got["a"][int(g)] for g in grid] == list(want_a)
    assert np.allclose([got["b"][int(g)] for g in grid], want_b)


def test_scaling_worked_example(spark):
    plan = features.feature_plan(
        spark.createDataFrame([(0, "a", 1.0, 0.0), (1, "b", 1.0, 0.0), (2, "c", 1.0, 0.0)], "position int, feature string, weight double, intercept double"),
        spark.createDataFrame([(0, "a", 10.0, 5.0), (1, "c", 4.0, 2.0)], "position int, feature string, center double, scale double"),
    )
    rows = features.collect_plan(plan)
    resampled = spark.createDataFrame(
        [("log", T0, "a", 15.0), ("log", T0, "b", 7.0)], "log_id string, second timestamp, feature string, value double"
    )
    out = features.scaled_feature_rows(resampled, rows).first()
    assert list(out["features"]) == [1.0, 0.0, -2.0]


def test_threshold_labels(spark):
    means = spark.createDataFrame([("a", 80.0), ("b", 80.001), ("c", 10.0)], "log_id string, probability_pct double")
    got = {r["log_id"]: r["verdict"] for r in features.label_by_threshold(means).collect()}
    assert got == {"a": "Random", "b": "ISO Fault", "c": "Random"}

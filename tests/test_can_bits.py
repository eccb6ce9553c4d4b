import pytest
from pyspark.sql import functions as F

from voltline.operators import can


def _catalogue(spark, defs):
    rows = [
        dict(frame_id=fid, signal=name, start=start, length=length, little_endian=True, signed=signed,
             is_float=is_float, scale=1.0, offset=0.0, choices=None, categorical=False, kept=True)
        for fid, name, start, length, signed, is_float in defs
    ]
    return rows, can.frame_catalogue(spark, rows)


def _frames(spark, words):
    data = [("log", i, fid, 8, int.from_bytes(bytes.fromhex(w), "big", signed=True)) for i, (fid, w) in enumerate(words)]
    return spark.createDataFrame(data, "log_id string, seq bigint, frame_id bigint, n_bytes int, word bigint").withColumn(
        "ts", F.current_timestamp()
    )


def test_little_endian_fields(spark):
    _, cat = _catalogue(spark, [(1, "u16", 0, 16, False, False), (1, "s16", 16, 16, True, False), (1, "top", 56, 8, False, False)])
    out = can.signal_rows(can.decode_frames(_frames(spark, [(1, "80000000FF9C03E8")]), cat))
    got = {r["signal"]: r["value"] for r in out.collect()}
    assert got == {"u16": 1000.0, "s16": -100.0, "top": 128.0}


def test_float_frame(spark):
    _, cat = _catalogue(spark, [(2, "fx", 0, 32, False, True), (2, "fy", 32, 32, False, True)])
    decoded = can.decode_frames(_frames(spark, [(2, "C01000003FC00000")]), cat)
    got = {r["signal"]: r["value"] for r in can.signal_rows(decoded).collect()}
    assert got == {"fx": 1.5, "fy": -2.25}
    floats = {r["signal"]: (r["x"], r["y"], r["value"]) for r in can.float_signals(decoded).collect()}
    assert floats == {"fx": (1.5, -2.25, 1.5), "fy": (1.5, -2.25, -2.25)}


def test_non_finite_float_is_null(spark):
    _, cat = _catalogue(spark, [(2, "fx", 0, 32, False, True)])
    out = can.signal_rows(can.decode_frames(_frames(spark, [(2, "000000007FC00000")]), cat)).first()
    assert out["value"] is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-07 10:14:02.123", "2026-03-07 10:14:02.123000"),
        (" 2026-03-07T10:14:02.1234567 ", "2026-03-07 10:14:02.123456"),
        ("2026-03-07 10:14:02", "2026-03-07 10:14:02.000000"),
        ("2026-02-30 10:14:02", None),
        ("NaT", None),
        ("", None),
        ("2026-03-07 25:00:00", None),
    ],
)
def test_parse_log_time(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(can.parse_log_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ts")
    ).first()
    assert row["ts"] == expected


def test_parse_frames_rules(spark):
    rows = [
        ("l", 1, "2026-03-07 10:14:02.123", "0x100", "0x0000000000000001"),
        ("l", 2, "2026-03-07 10:14:02.123", " 256 ", "  0x00FF  "),
        ("l", 3, "x", "0100", "0x00"),
        ("l", 4, "x", "0x1g", "0x00"),
        ("l", 5, "x", "0x10", "0x0"),
        ("l", 6, "x", "0x10", "0xzz"),
        ("l", 7, None, "0X1A", "0xFFFFFFFFFFFFFFFF"),
        ("l", 8, "x", None, "0x00"),
    ]
    df = spark.createDataFrame(rows, "log_id string, seq bigint, recvtime string, id string, data string")
    out = {r["seq"]: r for r in can.parse_frames(df).collect()}
    assert out[1]["frame_id"] == 256 and out[1]["word"] == 1 and out[1]["n_bytes"] == 8 and out[1]["reason"] is None
    assert out[2]["frame_id"] == 256 and out[2]["word"] == 255 and out[2]["n_bytes"] == 2
    assert out[7]["frame_id"] == 26 and out[7]["word"] == -1 and out[7]["ts"] is None and out[7]["reason"] is None
    for seq in (3, 4, 5, 6, 8):
        assert out[seq]["reason"], seq

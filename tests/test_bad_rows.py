"""Rows that are malformed or extreme give a reject or a value, and never stop a job.

All broken lines, ids and messages below are made up for these tests.
"""

import base64

from pyspark.sql import functions as F

from voltline.operators import can, orders, text
from voltline.plans import can as can_plans


def test_game_lines_with_long_and_odd_fields(spark):
    long = "x" * 100_000
    lines = [
        f'"{long}",t,5,1000',
        '"' + 'a""' * 5000 + '",t,6,2000',
        "u,t,7,3000,extra \u0085   text\nmore",
        '"a"",b,7,3000',
        '"a" b,t,\t8 ,4000',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    got = {r["n"]: r for r in text.parse_game_events(df).collect()}
    assert [got[i]["parsed"] for i in range(5)] == [True, True, True, False, True]
    assert got[0]["user"] == long and got[1]["user"] == 'a"' * 5000
    assert got[4]["user"] == "a b" and got[4]["score"] == 8


def test_can_frames_with_long_ids_and_white_space(spark):
    rows = [
        (1, "0x1FFFFFFFFFFFFFFFFFFFF", "0x00FF", "2026-03-07 10:14:02"),
        (2, "\t0x100\t", "\t0x00FF\r", "\t2026-03-07 10:14:02.5\t"),
        (3, "0x" + "0" * 40 + "10", "0x00FF", "2026-03-07 10:14:02"),
        (4, "9" * 50, "0x00FF", "2026-03-07 10:14:02"),
    ]
    df = spark.createDataFrame(rows, "seq long, id string, data string, recvtime string")
    got = {r["seq"]: r for r in can.parse_frames(df).collect()}
    assert got[1]["reason"] == got[4]["reason"] == "id out of range"
    assert got[2]["frame_id"] == 256 and got[2]["ts"].microsecond == 500_000
    assert got[3]["frame_id"] == 16


def test_work_logs_with_huge_times_and_line_ends(spark):
    def message(start, quantity="1"):
        return f"{{order: 7, start: {start}, end: 2.5, quantity: {quantity}, suit: 1, employee: E, task: T}}"

    rows = [(1, message("1" * 32)), (2, message("1.5", "1\n")), (3, message("1.5"))]
    got = {r["n"]: r["status"] for r in orders.parse_work_logs(spark.createDataFrame(rows, "n int, text string")).collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "ok"}


def test_envelopes_with_white_space_are_refused(spark):
    good = base64.b64encode(b"ABC").decode()
    df = spark.createDataFrame([(1, good), (2, good + "\n"), (3, None)], "n int, data string")
    assert {r["n"]: r["text"] for r in orders.unwrap_envelopes(df).collect()} == {1: "ABC", 2: None, 3: "World"}


def test_wide_table_holds_the_decoded_values(spark, small_dir):
    wide = can_plans.pivot_signals(spark, small_dir)
    names = wide.columns[3:]
    got = {(r["log_id"], r["seq"], n, str(r[n])) for r in wide.collect() for n in names if r[n] is not None}
    job = can_plans.CanDiagnosis(spark, small_dir)
    each = job.decoded.select("log_id", "seq", F.inline("decoded")).where(F.col("signal").isin(names))
    shown = {r["signal"] for r in job.catalogue_rows if r["categorical"]}
    expected = {(r["log_id"], r["seq"], r["signal"], str(v)) for r in each.collect() if (v := r["label"] if r["signal"] in shown else r["value"]) is not None}
    assert got == expected and got


def test_archived_lines_stay_in_order(spark, small_dir):
    job = can_plans.CanDiagnosis(spark, small_dir)
    written = job.archive(job.diagnosis, can_plans.run_dir(spark, "archive-order"))
    placed = written.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), "log_id", "line_no")
    last = {}
    for r in placed.orderBy("at").collect():
        key = r["file"], r["log_id"]
        assert last.get(key, -1) <= r["line_no"]
        last[key] = r["line_no"]
    assert last

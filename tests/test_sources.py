import json
import os
import tempfile

from voltline.plans import orders
from voltline.plans.orders import ORDER_SCHEMA
from voltline.sources.files import read_json_objects
from voltline.sources.tables import read_table
from voltline.sources.text import read_text_lines, write_text_shards


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_export_orders_csv_round_trip_and_overwrite(spark, odd_dir):
    first = _multiset(orders.export_orders_csv(spark, odd_dir))
    again = orders.export_orders_csv(spark, odd_dir)
    stored = read_table(spark, odd_dir, "app_orders")
    assert _multiset(again) == _multiset(stored) == first
    assert again.schema == ORDER_SCHEMA


def test_json_objects_with_declared_schema_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    objs = [
        {"id": 1, "riga": 10, "status": 2, "priority": 1, "actual_start": "2026-03-01T10:00:00.123456Z",
         "actual_end": None, "progress": None, "suit_id": 3},
        {"id": 2, "riga": 11, "status": 2, "priority": 2, "actual_start": None, "actual_end": None, "progress": 5,
         "suit_id": None},
    ]
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write("\n".join(json.dumps(o, indent=2) for o in objs))
    with open(os.path.join(folder, "list.json"), "w") as fh:
        json.dump(objs, fh)  # a list of objects is not a file of objects
    with open(os.path.join(folder, "b.json"), "w") as fh:
        json.dump({"id": 3, "riga": 12, "status": 1, "priority": 1, "actual_start": None, "actual_end": None,
                   "progress": 0, "suit_id": 1}, fh, indent=2)
    with open(os.path.join(folder, "c.json"), "w") as fh:
        fh.write('{\n  "id": 4,\n  "riga": ')  # made up for the test: a cut-off file
    rows, rejects = read_json_objects(spark, folder, ORDER_SCHEMA)
    got = {r["id"]: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["actual_start"].microsecond == 123456 and got[2]["progress"] == 5
    assert sorted(os.path.basename(r["path"]) for r in rejects.collect()) == ["c.json", "list.json"]


def test_text_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    values = ["a", "", "b,c", "", "é ü", "a"]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(3)
    write_text_shards(df, os.path.join(folder, "out"))
    with open(os.path.join(folder, "crlf.txt"), "w", newline="") as fh:
        fh.write("x\r\ny\rz\n")
    back = sorted(r["line"] for r in read_text_lines(spark, os.path.join(folder, "out", "part-*")).collect())
    assert back == sorted(values)
    mixed = sorted(r["line"] for r in read_text_lines(spark, os.path.join(folder, "crlf.txt")).collect())
    assert mixed == ["x", "y", "z"]

import base64
import datetime as dt

from pyspark.sql import functions as F

from voltline.plans.orders import ORDER_SCHEMA, OrderTracking
from voltline.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _b64(text):
    return base64.b64encode(text.encode()).decode()


def _msgs(spark, texts):
    rows = [(f"e{i}", dt.datetime(2026, 3, 1), i, None if t is None else _b64(t), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "event_id string, publish_time timestamp, seq bigint, data string, attributes map<string,string>")


def test_worked_example(spark):
    stored = spark.createDataFrame([(7, 100, 2, 1, None, None, 5, 1)], ORDER_SCHEMA)
    msgs = _msgs(spark, [
        "{order: 100, start: 10, end: 50, quantity: 2, suit: 1, employee: 3, task: 4}",
        "{order: 200, start: 20, end: 30, quantity: 1, suit: 9, employee: 3, task: 4}",
        "{order: 100, start: 5, end: 40, quantity: 3, suit: 1, employee: 3, task: 4}",
        "{order: 300, start: 1, end: 2, quantity: 0, suit: 1, employee: 3, task: 4}",
    ])
    job = OrderTracking(spark, msgs, stored)
    orders = {r["id"]: r for r in job.orders_after.collect()}
    sec = lambda v: (v - EPOCH).total_seconds() if v.tzinfo else (v.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()
    o7 = orders[7]
    assert (sec(o7["actual_start"]), sec(o7["actual_end"]), o7["progress"]) == (10, 40, 10)
    o8 = orders[8]
    assert (o8["riga"], o8["status"], o8["priority"], sec(o8["actual_start"]), sec(o8["actual_end"]), o8["progress"], o8["suit_id"]) == (
        200, 2, 2, 20, 30, 1, 9)
    events = [r["order_id"] for r in job.events.orderBy("seq").collect()]
    assert events == [7, 8, 7]
    rejects = {r["seq"]: r["reason"] for r in job.rejects.collect()}
    assert rejects == {3: "zero_quantity"}


def test_parse_rules(spark):
    msgs = _msgs(spark, [
        None,
        "{order: 1, start: 1.5, end: 2, quantity: 1, employee: E, task: T}",
        "{order: 1, start: 1, end: 2, quantity: 1, employee: E, task: T, order: 2}",
        "{order: 1, start: 1, end: 2, quantity: x, employee: E, task: T}",
        "{order: 1, start: 1, end: 2, quantity: 1, employee: E, task: a: b: c}",
        "{order: 1, start: 1, end: 2, quantity: 1, employee: E, task}",
        "{order: 1, start: 1.0000005, end: 2, quantity: 1, employee: E, task: T}",
    ])
    rows = msgs.collect()
    bad = rows[0].asDict()
    bad.update(event_id="bad", seq=99, data="not base64!")
    msgs = msgs.unionByName(spark.createDataFrame([bad], msgs.schema))
    job = OrderTracking(spark, msgs, spark.createDataFrame([], ORDER_SCHEMA))
    parsed = {r["seq"]: r for r in job.parsed.collect()}
    assert parsed[0]["status"] == "malformed"  # no data: the default text is not a work log
    assert parsed[99]["status"] == "undecodable"
    assert parsed[1]["status"] == "ok" and parsed[1]["suit"] is None
    assert parsed[2]["riga"] == 2
    assert parsed[3]["status"] == "malformed"
    assert parsed[4]["status"] == "ok" and parsed[4]["task"] == "a"
    assert parsed[5]["status"] == "malformed"
    start = parsed[6]["start_ts"]
    assert start.microsecond == 1 and start.second == 1


def _sequential(msgs, stored):
    """One message at a time, as a database would apply them."""
    orders = {r["id"]: dict(r.asDict()) for r in stored}
    by_riga = {}
    for oid in sorted(orders):
        by_riga.setdefault(orders[oid]["riga"], oid)
    next_id = max(orders, default=0)
    events = {}
    for m in sorted(msgs, key=lambda r: r["seq"]):
        oid = by_riga.get(m["riga"])
        if oid is None:
            if m["suit"] is None:
                continue
            next_id += 1
            oid = next_id
            by_riga[m["riga"]] = oid
            orders[oid] = dict(id=oid, riga=m["riga"], status=2, priority=2, actual_start=m["start_ts"],
                               actual_end=m["end_ts"], progress=m["quantity"], suit_id=m["suit"])
        else:
            o = orders[oid]
            if o["actual_start"] is None:
                o["actual_start"] = m["start_ts"]
            o["actual_end"] = m["end_ts"]
            o["progress"] = (o["progress"] or 0) + m["quantity"]
        events[m["event_id"]] = oid
    return orders, events


def test_upsert_equals_sequential_model(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        job = OrderTracking.from_tables(spark, d)
        msgs = job.accepted.collect()
        stored = read_table(spark, d, "app_orders").collect()
        want_orders, want_events = _sequential(msgs, stored)
        got = {r["id"]: r.asDict() for r in job.orders_after.collect()}
        assert got.keys() == want_orders.keys()
        for k in got:
            assert got[k] == want_orders[k], (k, got[k], want_orders[k])
        got_events = {r["event_id"]: r["order_id"] for r in job.events.collect()}
        assert got_events == want_events
        # every delivery is either the applied one of its event or a reject
        applied = {r["seq"] for r in job.applied.collect()}
        rejected = {r["seq"] for r in job.rejects.collect()}
        all_seq = {r["seq"] for r in read_table(spark, d, "work_msgs").collect()}
        assert applied.isdisjoint(rejected) and applied | rejected == all_seq

"""Order tracking from work-log push messages.

A message names an external order number (``riga``) and reports work done
on it.  Applied one at a time in arrival (``seq``) order, a message either
updates the stored order with that riga or creates a new one.  The same
result comes from set operations: per riga, fold the messages with
``min_by`` / ``max_by`` / ``sum`` in ``seq`` order and join once with the
stored table.  No SQL text is ever built from message values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.operators.evaluate import compute_once
from voltline.operators.training import running_totals

DEFAULT_TEXT = "World"
NEW_STATUS, NEW_PRIORITY = 2, 2

_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

ORDER_COLUMNS = ["id", "riga", "status", "priority", "actual_start", "actual_end", "progress", "suit_id"]


def unwrap_envelopes(msgs: DataFrame) -> DataFrame:
    """Add ``text``: the UTF-8 text of base64 ``data``; 'World' when data is null.

    Null when data is not standard base64 (A-Z, a-z, 0-9, + and /, padded
    with = to a multiple of four, no white space) or not valid UTF-8.
    """
    data = F.col("data")
    decoded = F.try_validate_utf8(F.unbase64(data).cast("string"))
    text = F.when(data.isNull(), F.lit(DEFAULT_TEXT)).when(data.rlike(_BASE64), decoded)
    return msgs.withColumn("text", text)


def wrap_envelopes(texts: DataFrame) -> DataFrame:
    """Add ``body``: ``{"binary_data": "<URL-safe base64 of the text>"}``, padding kept."""
    b64 = F.translate(F.regexp_replace(F.base64(F.encode(F.col("text"), "UTF-8")), r"[\r\n]", ""), "+/", "-_")
    return texts.withColumn("body", F.concat(F.lit('{"binary_data": "'), b64, F.lit('"}')))


def _last_value(entries: Column, key: str) -> Column:
    hits = F.filter(entries, lambda e: e.getField("k") == key)
    return F.try_element_at(hits, F.lit(-1)).getField("v")


def _micros(decimal_text: Column) -> Column:
    # exact decimal rounded half-up to the microsecond; null beyond the range of times
    return F.try_multiply(decimal_text.try_cast("decimal(38,6)"), F.lit(1_000_000)).try_cast("bigint")


def parse_work_logs(texts: DataFrame) -> DataFrame:
    """Parse ``{order: 1, start: 1.5, ...}`` texts (keys unquoted, so not JSON).

    Adds ``status``: 'undecodable' (null text), 'malformed' (a piece without
    ': ', a missing or ill-typed field), 'zero_quantity' or 'ok', and the
    typed fields ``riga``, ``start_ts``, ``end_ts``, ``quantity``, ``suit``,
    ``employee``, ``task``.  The first and last character are dropped, the
    rest split at ', ', each piece at ': ' (key before the first, value up to
    any second); a repeated key keeps its last value.
    """
    t = F.col("text")
    body = F.when(F.length(t) >= 2, F.expr("substring(text, 2, length(text) - 2)")).otherwise(F.lit(""))
    pieces = F.split(body, ", ", -1)
    entries = F.transform(
        pieces,
        lambda p: F.struct(
            F.split(p, ": ", -1).getItem(0).alias("k"),
            F.try_element_at(F.split(p, ": ", -1), F.lit(2)).alias("v"),
        ),
    )
    staged = texts.withColumn("_e", entries)
    fields = {k: _last_value(F.col("_e"), k) for k in ("order", "start", "end", "quantity", "suit", "employee", "task")}
    staged = staged.withColumns({f"_{k}": v for k, v in fields.items()})
    whole = F.forall("_e", lambda e: e.getField("v").isNotNull())
    typed = {
        "riga": F.when(F.col("_order").rlike(_INTEGER), F.col("_order").try_cast("bigint")),
        "quantity": F.when(F.col("_quantity").rlike(_INTEGER), F.col("_quantity").try_cast("bigint")),
        "start_ts": F.when(F.col("_start").rlike(_DECIMAL), F.timestamp_micros(_micros(F.col("_start")))),
        "end_ts": F.when(F.col("_end").rlike(_DECIMAL), F.timestamp_micros(_micros(F.col("_end")))),
        "suit": F.when(F.col("_suit").rlike(_INTEGER), F.col("_suit").try_cast("bigint")),
        "employee": F.col("_employee"),
        "task": F.col("_task"),
    }
    staged = staged.withColumns(typed)
    complete = (
        whole
        & F.col("riga").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
        & F.col("employee").isNotNull()
        & F.col("task").isNotNull()
    )
    status = (
        F.when(t.isNull(), F.lit("undecodable"))
        .when(~F.coalesce(complete, F.lit(False)), F.lit("malformed"))
        .when(F.col("quantity") == 0, F.lit("zero_quantity"))
        .otherwise(F.lit("ok"))
    )
    out = {k: F.col(k) for k in typed}
    out["status"] = status
    return compute_once(staged, out, drop=("_e", *[f"_{k}" for k in fields]))


MESSAGE_COLUMNS = ["event_id", "seq", "riga", "start_ts", "end_ts", "quantity", "suit", "employee", "task"]


def accepted_messages(parsed: DataFrame) -> DataFrame:
    """One row per event_id with an accepted delivery, from its lowest-seq one."""
    ok = parsed.where(F.col("status") == "ok").select(*MESSAGE_COLUMNS)
    first = ok.groupBy("event_id").agg(F.min("seq").alias("seq"))
    return ok.join(first, ["event_id", "seq"]).select(*MESSAGE_COLUMNS)


def stored_riga_ids(orders: DataFrame) -> DataFrame:
    """Per riga: the lowest stored id (``order_id``)."""
    return orders.groupBy("riga").agg(F.min("id").alias("order_id"))


def lookup_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Each message with the lowest stored order id of its riga, or null."""
    return messages.select("event_id", "seq", "riga").join(stored_riga_ids(orders), "riga", "left").select(
        "event_id", "seq", "riga", "order_id"
    )


def find_new_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Rigas the messages name that no stored order has, with message count and first seq."""
    new = messages.join(orders.select("riga"), "riga", "left_anti")
    return new.groupBy("riga").agg(F.count(F.lit(1)).alias("n_messages"), F.min("seq").alias("first_seq"))


def _creations(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per new riga: the creating message (lowest seq with a suit)."""
    new = messages.join(orders.select("riga"), "riga", "left_anti")
    return (
        new.where(F.col("suit").isNotNull())
        .groupBy("riga")
        .agg(F.min(F.struct("seq", "suit", "start_ts", "end_ts")).alias("c"))
        .select("riga", F.col("c.seq").alias("first_seq"), F.col("c.suit").alias("suit_id"),
                F.col("c.start_ts").alias("c_start"), F.col("c.end_ts").alias("c_end"))
    )


def global_rank(spark: SparkSession, df: DataFrame, order_col: str, materialize) -> DataFrame:
    """Add ``rank``: the 1-based position of each row in ``order_col`` order (values unique).

    Rows are range-partitioned and written once; ranks are then the row
    number inside each partition plus the row counts of all earlier
    partitions, so no single task sorts every row.
    """
    ranged = materialize(df.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_part", before.alias("_before"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    return ranged.join(F.broadcast(offsets), "_part").withColumn("rank", F.col("_before") + local).drop("_part", "_before")


def top_id(orders: DataFrame) -> int:
    """The highest order id, 0 without orders."""
    return orders.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def assign_order_ids(spark: SparkSession, messages: DataFrame, orders: DataFrame, materialize, top: int | None = None) -> DataFrame:
    """New orders: riga, first_seq, suit_id and id = max stored id + rank of first_seq.

    ``top`` gives the highest stored id where ``orders`` holds only the orders that the messages may name.
    """
    created = _creations(messages, orders)
    top = top_id(orders) if top is None else top
    ranked = global_rank(spark, created, "first_seq", materialize)
    return ranked.select(
        "riga", "first_seq", "suit_id", (F.lit(int(top)) + F.col("rank")).cast("bigint").alias("id"), "c_start", "c_end"
    )


def upsert_orders(messages: DataFrame, orders: DataFrame, new_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply messages in seq order; returns (order table afterwards, applied messages with order_id).

    Known riga: actual_start is set only if null (to the first message's
    start), actual_end becomes the last message's end, progress grows by the
    quantities (null counting as 0).  Unknown riga: the lowest-seq message
    with a suit creates the order and later messages update it; earlier ones
    without a suit are lost.
    """
    stored = stored_riga_ids(orders)
    matched = messages.join(stored, "riga", "inner")
    created = messages.join(new_ids.select("riga", "id", "first_seq"), "riga", "inner").where(F.col("seq") >= F.col("first_seq"))
    applied = matched.select(*MESSAGE_COLUMNS, "order_id").unionByName(
        created.select(*MESSAGE_COLUMNS, F.col("id").alias("order_id"))
    )
    folded = applied.groupBy("order_id").agg(
        F.min_by("start_ts", "seq").alias("m_start"),
        F.max_by("end_ts", "seq").alias("m_end"),
        F.sum("quantity").alias("m_qty"),
    )
    updated = orders.join(folded, orders["id"] == folded["order_id"], "left").select(
        "id",
        "riga",
        "status",
        "priority",
        F.coalesce(F.col("actual_start"), F.col("m_start")).alias("actual_start"),
        F.coalesce(F.col("m_end"), F.col("actual_end")).alias("actual_end"),
        F.when(F.col("order_id").isNull(), F.col("progress")).otherwise(F.coalesce(F.col("progress"), F.lit(0)) + F.col("m_qty")).alias("progress"),
        "suit_id",
    )
    fresh = new_ids.join(folded, new_ids["id"] == folded["order_id"]).select(
        "id",
        "riga",
        F.lit(NEW_STATUS).cast("int").alias("status"),
        F.lit(NEW_PRIORITY).cast("int").alias("priority"),
        F.col("c_start").alias("actual_start"),
        F.col("m_end").alias("actual_end"),
        F.col("m_qty").cast("bigint").alias("progress"),
        "suit_id",
    )
    return updated.unionByName(fresh), applied


def order_changes(applied: DataFrame, orders: DataFrame, new_ids: DataFrame, materialize) -> DataFrame:
    """Per applied message its order as it stands right after it, and whether the message created it.

    Progress is a running total over all messages in order and ``seq`` order,
    less the total before the order's first message, so an order with very
    many messages spreads over many tasks.
    """
    rows = running_totals(applied.select("seq", "event_id", "order_id", "start_ts", "end_ts", "quantity"), ["order_id", "seq"], ["quantity"], materialize)
    firsts = rows.groupBy(F.col("order_id").alias("id")).agg(
        F.min_by("start_ts", "seq").alias("first_start"), F.min_by(F.col("cum_quantity") - F.col("quantity"), "seq").alias("before")
    )
    none = F.lit(None).cast("bigint")
    known = orders.select("id", "riga", "status", "priority", "actual_start", "progress", "suit_id", none.alias("created_by"))
    new = new_ids.select(
        "id", "riga", F.lit(NEW_STATUS).alias("status"), F.lit(NEW_PRIORITY).alias("priority"), F.col("c_start").alias("actual_start"),
        none.alias("progress"), "suit_id", F.col("first_seq").alias("created_by"),
    )
    rows = rows.join(firsts.join(known.unionByName(new), "id"), F.col("order_id") == F.col("id"))
    return rows.select(
        "seq", "event_id", F.when(F.col("seq") == F.col("created_by"), "insert").otherwise("update").alias("change"),
        "id", "riga", "status", "priority", F.coalesce("actual_start", "first_start").alias("actual_start"), F.col("end_ts").alias("actual_end"),
        (F.coalesce("progress", F.lit(0)) + F.col("cum_quantity") - F.col("before")).alias("progress"), "suit_id",
    )


def order_events(applied: DataFrame) -> DataFrame:
    """One work event per applied message."""
    return applied.select(
        "event_id",
        "seq",
        "start_ts",
        "end_ts",
        F.col("employee").alias("employee_id"),
        F.col("task").alias("task_id"),
        "quantity",
        "order_id",
    )


def reject_reasons(parsed: DataFrame, applied: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every delivery not applied, with the first reason that holds.

    ``parsed`` holds every delivery with its parse ``status``; ``applied``
    the deliveries that changed an order; ``earlier`` optionally the
    ``(event_id, seq)`` of deliveries accepted before these.
    """
    ok = parsed.where(F.col("status") == "ok").select("event_id", "seq")
    if earlier is not None:
        ok = ok.unionByName(earlier.select("event_id", "seq"))
    first_ok = ok.groupBy("event_id").agg(F.min("seq").alias("_first"))
    applied_seq = applied.select("seq", F.lit(True).alias("_applied"))
    out = parsed.select("event_id", "seq", "status").join(first_ok, "event_id", "left").join(applied_seq, "seq", "left")
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("seq") > F.col("_first"), F.lit("redelivery"))
        .when(F.col("_applied").isNull(), F.lit("missing_suit"))
    )
    return out.select("event_id", "seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def work_hours(events: DataFrame) -> DataFrame:
    """Hours covered, events started and their quantity per ``employee_id`` and UTC day.

    Events are cut at midnight first, so overlaps are resolved within one
    employee's day.  Very long events are cut in two steps, which keeps every
    row small.
    """
    day, block = 86_400_000_000, 1000
    at = lambda c: F.floor(F.col(c) / F.lit(day))
    rows = events.select("employee_id", "quantity", F.unix_micros("start_ts").alias("a"), F.unix_micros("end_ts").alias("b"))
    started = rows.select("employee_id", at("a").alias("day"), F.lit(0).cast("long").alias("micros"), F.lit(1).alias("n"), "quantity")
    spans = rows.where("b > a").select("employee_id", "a", "b", at("a").alias("first"), F.floor((F.col("b") - 1) / F.lit(day)).alias("last"))
    spans = spans.select("*", F.explode(F.sequence("first", "last", F.lit(block).cast("long"))).alias("from"))
    spans = spans.select("*", F.explode(F.sequence("from", F.least("last", F.col("from") + block - 1), F.lit(1).cast("long"))).alias("day"))
    spans = spans.select("employee_id", "day", F.greatest("a", F.col("day") * day).alias("a"), F.least("b", (F.col("day") + 1) * day).alias("b"))
    earlier = Window.partitionBy("employee_id", "day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("b") - F.greatest("a", F.coalesce(F.max("b").over(earlier), F.col("a"))))
    covered = spans.select("employee_id", "day", new.alias("micros"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("quantity"))
    return started.union(covered).groupBy("employee_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("work_date")).agg(
        (F.sum("micros") / 3_600_000_000).alias("worked_hours"), F.sum("n").alias("n_events"), F.sum("quantity").alias("quantity")
    )

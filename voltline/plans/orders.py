"""Order tracking jobs over work-log push messages and the stored order table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.operators import orders as op
from voltline.plans.common import materialize
from voltline.session import shared_dir, use_utc
from voltline.sources.files import read_csv_table, write_csv_table
from voltline.sources.tables import read_table

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("riga", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("actual_start", T.TimestampType()),
        T.StructField("actual_end", T.TimestampType()),
        T.StructField("progress", T.LongType()),
        T.StructField("suit_id", T.LongType()),
    ]
)

WORK_MSG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

UNWRAP_ENVELOPES_SQL = """
SELECT event_id, seq,
  CASE WHEN data IS NULL THEN 'World'
       WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
       THEN CASE WHEN TRY(decode(from_base64(data))) IS NOT NULL THEN decode(from_base64(data)) END
  END AS text
FROM work_msgs
"""

# Reference SQL (DuckDB) for the work-log queries: the common parse, then one statement per query.
_WORK_LOG_CTES = r"""
WITH texts AS (
  SELECT event_id, seq,
    CASE WHEN data IS NULL THEN 'World'
         WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
         THEN TRY(decode(from_base64(data))) END AS text
  FROM work_msgs
), pieces AS (
  SELECT event_id, seq, text,
    list_transform(string_split(CASE WHEN length(text) >= 2 THEN substr(text, 2, length(text) - 2) ELSE '' END, ', '),
                   lambda p: {'k': string_split(p, ': ')[1], 'v': string_split(p, ': ')[2]}) AS e
  FROM texts
), fields AS (
  SELECT event_id, seq, text,
    len(list_filter(e, lambda x: x.v IS NULL)) = 0 AS whole,
    list_filter(e, lambda x: x.k = 'order')[-1].v AS f_order,
    list_filter(e, lambda x: x.k = 'start')[-1].v AS f_start,
    list_filter(e, lambda x: x.k = 'end')[-1].v AS f_end,
    list_filter(e, lambda x: x.k = 'quantity')[-1].v AS f_quantity,
    list_filter(e, lambda x: x.k = 'suit')[-1].v AS f_suit,
    list_filter(e, lambda x: x.k = 'employee')[-1].v AS employee,
    list_filter(e, lambda x: x.k = 'task')[-1].v AS task
  FROM pieces
), typed AS (
  SELECT event_id, seq, text, whole, employee, task,
    CASE WHEN regexp_full_match(f_order, '[+-]?[0-9]+') THEN TRY_CAST(f_order AS BIGINT) END AS riga,
    CASE WHEN regexp_full_match(f_quantity, '[+-]?[0-9]+') THEN TRY_CAST(f_quantity AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(f_suit, '[+-]?[0-9]+') THEN TRY_CAST(f_suit AS BIGINT) END AS suit,
    CASE WHEN regexp_full_match(f_start, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN make_timestamp(TRY_CAST(TRY_CAST(f_start AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END AS start_ts,
    CASE WHEN regexp_full_match(f_end, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN make_timestamp(TRY_CAST(TRY_CAST(f_end AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END AS end_ts
  FROM fields
), parsed AS (
  SELECT *,
    CASE WHEN text IS NULL THEN 'undecodable'
         WHEN NOT coalesce(whole AND riga IS NOT NULL AND quantity IS NOT NULL AND start_ts IS NOT NULL
                           AND end_ts IS NOT NULL AND employee IS NOT NULL AND task IS NOT NULL, false) THEN 'malformed'
         WHEN quantity = 0 THEN 'zero_quantity'
         ELSE 'ok' END AS status
  FROM typed
), accepted AS (
  SELECT event_id, seq, riga, start_ts, end_ts, quantity, suit, employee, task
  FROM parsed WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), stored AS (
  SELECT riga, min(id) AS order_id FROM app_orders GROUP BY riga
), creators AS (
  SELECT a.riga, min(a.seq) AS first_seq, arg_min(a.suit, a.seq) AS suit_id,
         arg_min(a.start_ts, a.seq) AS c_start
  FROM accepted a ANTI JOIN app_orders o ON o.riga = a.riga
  WHERE a.suit IS NOT NULL GROUP BY a.riga
), new_ids AS (
  SELECT riga, first_seq, suit_id, c_start,
         CAST((SELECT coalesce(max(id), 0) FROM app_orders) + row_number() OVER (ORDER BY first_seq) AS BIGINT) AS id
  FROM creators
), applied AS (
  SELECT a.*, s.order_id FROM accepted a JOIN stored s USING (riga)
  UNION ALL
  SELECT a.*, n.id AS order_id FROM accepted a JOIN new_ids n USING (riga) WHERE a.seq >= n.first_seq
), folded AS (
  SELECT order_id, arg_min(start_ts, seq) AS m_start, arg_max(end_ts, seq) AS m_end,
         CAST(sum(quantity) AS BIGINT) AS m_qty
  FROM applied GROUP BY order_id
)
"""

PARSE_WORK_LOGS_SQL = _WORK_LOG_CTES + "SELECT event_id, seq, riga, start_ts, end_ts, quantity, suit, employee, task FROM accepted"

LOOKUP_ORDERS_SQL = _WORK_LOG_CTES + "SELECT a.event_id, a.seq, a.riga, s.order_id FROM accepted a LEFT JOIN stored s USING (riga)"

FIND_NEW_ORDERS_SQL = _WORK_LOG_CTES + (
    "SELECT a.riga, count(*) AS n_messages, min(a.seq) AS first_seq "
    "FROM accepted a ANTI JOIN app_orders o ON o.riga = a.riga GROUP BY a.riga"
)

ASSIGN_ORDER_IDS_SQL = _WORK_LOG_CTES + "SELECT riga, first_seq, suit_id, id FROM new_ids"

UPSERT_ORDERS_SQL = _WORK_LOG_CTES + """
SELECT o.id, o.riga, o.status, o.priority,
       coalesce(o.actual_start, f.m_start) AS actual_start,
       coalesce(f.m_end, o.actual_end) AS actual_end,
       CASE WHEN f.order_id IS NULL THEN o.progress ELSE coalesce(o.progress, 0) + f.m_qty END AS progress,
       o.suit_id
FROM app_orders o LEFT JOIN folded f ON f.order_id = o.id
UNION ALL
SELECT n.id, n.riga, 2, 2, n.c_start, f.m_end, f.m_qty, n.suit_id
FROM new_ids n JOIN folded f ON f.order_id = n.id
"""

APPEND_ORDER_EVENTS_SQL = _WORK_LOG_CTES + (
    "SELECT event_id, seq, start_ts, end_ts, employee AS employee_id, task AS task_id, quantity, order_id FROM applied"
)

WORK_MSG_REJECTS_SQL = _WORK_LOG_CTES + """
SELECT event_id, seq, reason FROM (
  SELECT p.event_id, p.seq,
         CASE WHEN p.status <> 'ok' THEN p.status
              WHEN p.seq > f.first_ok THEN 'redelivery'
              WHEN ap.seq IS NULL THEN 'missing_suit' END AS reason
  FROM parsed p
  LEFT JOIN (SELECT event_id, min(seq) AS first_ok FROM parsed WHERE status = 'ok' GROUP BY event_id) f USING (event_id)
  LEFT JOIN applied ap ON ap.seq = p.seq
) WHERE reason IS NOT NULL
"""

SCAN_ORDER_TABLE_SQL = _WORK_LOG_CTES + (
    "SELECT id, riga, actual_start, progress FROM app_orders WHERE riga IN (SELECT riga FROM accepted)"
)

WRAP_ENVELOPES_SQL = _WORK_LOG_CTES + (
    "SELECT seq, '{\"binary_data\": \"' || replace(replace(to_base64(encode(text)), '+', '-'), '/', '_') || '\"}' AS body "
    "FROM texts WHERE text IS NOT NULL"
)


class OrderTracking:
    """Intermediate tables of one order-tracking run over a batch of messages."""

    def __init__(self, spark: SparkSession, msgs: DataFrame, stored: DataFrame):
        use_utc(spark)
        self.spark = spark
        self.msgs = msgs
        self.stored = stored.select(*op.ORDER_COLUMNS)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "OrderTracking":
        return cls(spark, read_table(spark, data_dir, "work_msgs"), read_table(spark, data_dir, "app_orders"))

    def _materialize(self, df: DataFrame, purpose: str = "order-rank") -> DataFrame:
        return materialize(self.spark, df, purpose)

    @cached_property
    def texts(self) -> DataFrame:
        return op.unwrap_envelopes(self.msgs.select("event_id", "seq", "data"))

    @cached_property
    def parsed(self) -> DataFrame:
        """Every delivery with its parse status; written once, since every later step reads it."""
        return self._materialize(op.parse_work_logs(self.texts), "work-logs-parsed")

    @cached_property
    def accepted(self) -> DataFrame:
        return op.accepted_messages(self.parsed)

    @cached_property
    def new_ids(self) -> DataFrame:
        return op.assign_order_ids(self.spark, self.accepted, self.stored, self._materialize)

    @cached_property
    def upserted(self) -> tuple[DataFrame, DataFrame]:
        return op.upsert_orders(self.accepted, self.stored, self.new_ids)

    @property
    def orders_after(self) -> DataFrame:
        return self.upserted[0]

    @property
    def applied(self) -> DataFrame:
        return self.upserted[1]

    @property
    def events(self) -> DataFrame:
        return op.order_events(self.applied)

    @property
    def rejects(self) -> DataFrame:
        return op.reject_reasons(self.parsed, self.applied)


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's base64 data as UTF-8 text ('World' for messages without data)."""
    return OrderTracking.from_tables(spark, data_dir).texts.select("event_id", "seq", "text")


def wrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded message texts wrapped as device-publish JSON bodies."""
    texts = OrderTracking.from_tables(spark, data_dir).texts.where(F.col("text").isNotNull())
    return op.wrap_envelopes(texts).select("seq", "body")


def parse_work_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted work-log messages, typed, one per event id."""
    return OrderTracking.from_tables(spark, data_dir).accepted


def lookup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted message with the stored order id its riga resolves to."""
    job = OrderTracking.from_tables(spark, data_dir)
    return op.lookup_orders(job.accepted, job.stored)


def find_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers named by accepted messages that are not stored yet."""
    job = OrderTracking.from_tables(spark, data_dir)
    return op.find_new_orders(job.accepted, job.stored)


def assign_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the orders the messages create, gap-free above the stored maximum."""
    return OrderTracking.from_tables(spark, data_dir).new_ids.select("riga", "first_seq", "suit_id", "id")


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table after applying every accepted message, written as a new version."""
    job = OrderTracking.from_tables(spark, data_dir)
    return materialize(spark, job.orders_after, "orders-version")


def append_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One work event per applied message, with its order id."""
    return OrderTracking.from_tables(spark, data_dir).events


def work_msg_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery that changes nothing, with the first reason."""
    return OrderTracking.from_tables(spark, data_dir).rejects


def scan_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders (id, riga, actual_start, progress) whose riga an accepted message names."""
    job = OrderTracking.from_tables(spark, data_dir)
    wanted = job.accepted.select("riga").distinct()
    return job.stored.select("id", "riga", "actual_start", "progress").join(wanted, "riga", "left_semi").select(
        "id", "riga", "actual_start", "progress"
    )


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table as CSV with a header to a fixed folder, replacing it; read it back."""
    use_utc(spark)
    target = f"{shared_dir(spark)}/exports/app_orders_csv"
    write_csv_table(read_table(spark, data_dir, "app_orders").select(*op.ORDER_COLUMNS), target)
    return read_csv_table(spark, target, ORDER_SCHEMA)


def work_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worked hours, work events and quantity of every employee and day."""
    return op.work_hours(append_order_events(spark, data_dir))

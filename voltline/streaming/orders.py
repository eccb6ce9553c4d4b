"""Streaming order tracking: work-log messages applied per micro-batch.

The order table is split into parts by a hash of the order number.  Each
micro-batch reads and rewrites only the parts its messages touch, and writes
under the job's folder:

- ``orders/batch_id=N/part=P``: the touched parts after batch N;
- ``accepted``, ``applied``, ``events``, ``changes``, ``rejects``, each with a
  folder ``batch_id=N``;
- ``commits/batch_id=N``, written last: it names the batch that holds the
  current state of every part, and so publishes the batch.

A batch whose commit exists is skipped, and an uncommitted one overwrites
its own folders, so replays after a crash and restarts from the checkpoint
change nothing.  Redeliveries are recognised across batches through the
accepted event ids of committed batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators import orders as op
from voltline.session import child_paths, path_exists
from voltline.streaming.common import StreamPaths

#: Parts of the order table.  More parts make small batches cheaper and large ones dearer.
PARTS = 32
#: Stands for the batch before the first, which holds the orders that were there at the start.
START = -1


@dataclass(frozen=True)
class OrderState:
    """The published order table: its highest id and the batch that last wrote each part."""

    top_id: int
    parts: dict[int, int]


class OrderTables:
    """Reads the published state of an order-tracking job folder."""

    def __init__(self, spark: SparkSession, root: str, initial_orders: DataFrame):
        self.spark = spark
        self.root = root
        self.initial = initial_orders.select(*op.ORDER_COLUMNS)

    def last_committed(self, before: int | None = None) -> int | None:
        """The latest published batch, or the latest ahead of batch ``before``; none yet gives None.

        Batches are published in order, so all earlier ones are published too.
        """
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return None
        batches = self.spark.read.parquet(path)
        if before is not None:
            batches = batches.where(F.col("batch_id") < before)
        return batches.agg(F.max("batch_id")).first()[0]

    def state(self, before: int | None = None) -> OrderState:
        last = self.last_committed(before)
        if last is not None:
            commit = self.spark.read.parquet(f"{self.root}/commits/batch_id={last}").first()
            return OrderState(commit["top_id"], commit["parts"])
        if not path_exists(self.spark, f"{self.root}/orders/batch_id={START}/_SUCCESS"):
            self.write_parts(self.initial, START)
        return OrderState(op.top_id(self.initial), {part: START for part in self.written_parts(START)})

    def write_parts(self, orders: DataFrame, batch_id: int) -> None:
        rows = orders.withColumn("part", part_of(F.col("riga"))).repartition("part")
        rows.write.mode("overwrite").option("maxRecordsPerFile", 5_000_000).partitionBy("part").parquet(f"{self.root}/orders/batch_id={batch_id}")

    def written_parts(self, batch_id: int) -> list[int]:
        folders = child_paths(self.spark, f"{self.root}/orders/batch_id={batch_id}")
        return [int(path.rsplit("part=", 1)[1]) for path in folders if "/part=" in path]

    def part_orders(self, state: OrderState, parts: set[int] | None = None) -> DataFrame:
        """The orders of some parts, or of all, as of ``state``."""
        wanted = [f"{self.root}/orders/batch_id={batch}/part={part}" for part, batch in state.parts.items() if parts is None or part in parts]
        return self.spark.read.schema(self.initial.schema).parquet(*wanted) if wanted else self.initial.where("false")

    def orders(self, before: int | None = None) -> DataFrame:
        return self.part_orders(self.state(before))

    def _committed_part(self, name: str, before: int | None = None) -> DataFrame | None:
        last = self.last_committed(before)
        if last is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("batch_id") <= last).drop("batch_id")

    def events(self) -> DataFrame | None:
        return self._committed_part("events")

    def changes(self) -> DataFrame | None:
        """Every order as it stood after each applied message."""
        return self._committed_part("changes")

    def rejects(self) -> DataFrame | None:
        return self._committed_part("rejects")

    def accepted(self, before: int) -> DataFrame | None:
        return self._committed_part("accepted", before)


def part_of(riga: Column) -> Column:
    return F.pmod(F.xxhash64(riga), F.lit(PARTS)).cast("int")


def apply_batch(spark: SparkSession, tables: OrderTables, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of work-log messages (see the module description)."""
    last = tables.last_committed()
    if last is not None and batch_id <= last:
        return

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{tables.root}/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    parsed = written(op.parse_work_logs(op.unwrap_envelopes(batch.select("event_id", "seq", "data"))), "parsed")
    earlier = tables.accepted(before=batch_id)
    accepted = op.accepted_messages(parsed)
    if earlier is not None:
        earlier = written(earlier.select("event_id", "seq").join(parsed.select("event_id").distinct(), "event_id", "left_semi"), "redelivered")
        accepted = accepted.join(earlier.select("event_id"), "event_id", "left_anti")
    accepted = written(accepted, "accepted")

    state = tables.state(before=batch_id)
    touched = {r[0] for r in accepted.select(part_of(F.col("riga"))).distinct().collect()}  # at most PARTS rows
    stored = tables.part_orders(state, touched)
    new_ids = written(op.assign_order_ids(spark, accepted, stored, lambda df: written(df, "rank"), state.top_id), "new-ids")
    after, applied = op.upsert_orders(accepted, stored, new_ids)

    applied = written(applied, "applied")
    written(op.order_events(applied), "events")
    written(op.order_changes(applied, stored, new_ids, lambda df: written(df, "totals")), "changes")
    written(op.reject_reasons(parsed, applied, earlier), "rejects")
    tables.write_parts(after, batch_id)
    parts = state.parts | {part: batch_id for part in tables.written_parts(batch_id)}
    commit = [(max(state.top_id, op.top_id(new_ids)), parts)]
    written(spark.createDataFrame(commit, "top_id bigint, parts map<int,bigint>"), "commits")


def start_order_tracking(spark: SparkSession, msgs: DataFrame, initial_orders: DataFrame, paths: StreamPaths):
    """Start the streaming order-tracking query over a stream of work-log messages."""
    tables = OrderTables(spark, paths.output, initial_orders)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, tables, batch, batch_id)

    query = (
        msgs.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{paths.checkpoint}/orders")
        .trigger(availableNow=True)
        .start()
    )
    return query, tables

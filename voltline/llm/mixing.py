"""Mixing sources so that every stretch of the corpus keeps to target weights.

The text of each source is cut into blocks of equal volume.  As in Pfair
scheduling, a source with weight ``w`` gives its block ``j`` a release time
``j / w`` and a deadline ``(j + 1) / w``, and the released block with the
earliest deadline goes next.  At any point each source is then less than one
block away from its share.  Weights are whole shares of a cycle, after which
the schedule repeats, so one cycle is worked out and every block's slot follows
from it; no task ever walks the whole sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.llm.common import packed, staged


def shares(weights: Mapping[str, float], cycle: int) -> dict[str, int]:
    """Whole shares of ``cycle`` slots closest to the weights, at least one each (the cycle grows if it must)."""
    known = {k: w for k, w in weights.items() if w > 0}
    cycle, total = max(cycle, 2 * len(known)), sum(known.values())
    exact = {k: w / total * cycle for k, w in known.items()}
    found = {k: max(1, int(x)) for k, x in exact.items()}
    order = sorted(known, key=lambda k: (found[k] - exact[k], str(k)))
    while (left := cycle - sum(found.values())) != 0:
        for k in order if left > 0 else [k for k in reversed(order) if found[k] > 1]:
            if left:
                found[k] += 1 if left > 0 else -1
                left += -1 if left > 0 else 1
    return found


def schedule(parts: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """One cycle as ``(source, turn, slot)``, earliest deadline first among released blocks."""
    cycle = sum(parts.values())
    waiting = [(0, -(-cycle // n), str(k), k, 0) for k, n in parts.items()]
    heapq.heapify(waiting)
    ready, out = [], []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, k, turn = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, k, turn))
        _, name, k, turn = heapq.heappop(ready)
        out.append((k, turn, slot))
        if turn + 1 < parts[k]:
            heapq.heappush(waiting, ((turn + 1) * cycle // parts[k], -(-(turn + 2) * cycle // parts[k]), name, k, turn + 1))
    return out


def mix(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = 50_000, cycle: int = 1000, seed: int = 1
) -> DataFrame:
    """Every row's place in the mixture: ``doc_id, source, block, slot, place``.

    Sorting by ``slot, place`` gives the mixed corpus.  Within a source the
    order is a seeded shuffle.  A document belongs to the block in which it
    starts.  When a source runs out, its slots stay empty and the others keep
    their proportions to each other.  Nothing is dropped or repeated.

    Without ``weights`` each source counts with the square root of its volume.
    Sources that the weights leave out, and null sources unless ``""`` is
    named, share the smallest weight.  Null texts have no volume.
    """
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), size.alias("size"), draw.alias("draw"), F.xxhash64("text").alias("tie"))
    rows = staged(rows, "mix-sizes")
    # Slices of the shuffled order, fine enough that a dominant source spreads over many tasks.
    slices = max(1, rows.count() // 5000)
    rows = rows.withColumn("slice", F.floor((F.col("draw") / 2.0**64 + 0.5) * slices))
    totals = staged(rows.groupBy("source", "slice").agg(F.sum("size").alias("total")), "mix-slices")
    before = F.sum("total").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("source", "slice", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "tie").rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("before") + F.col("inside") - F.col("size")
    placed = rows.withColumn("inside", inside).join(offsets, ["source", "slice"]).withColumn("start", start)

    volume = {r["source"]: r["volume"] for r in totals.groupBy("source").agg(F.sum("total").alias("volume")).collect()}
    wanted = {s: (weights.get(s, min(weights.values())) if weights else max(1, v) ** 0.5) for s, v in volume.items()}
    parts = shares(wanted, cycle) if wanted else {}
    turns = docs.sparkSession.createDataFrame([(k, parts[k], turn, slot) for k, turn, slot in schedule(parts)], "source string, share long, turn long, first long")
    length = sum(parts.values())
    share = F.create_map(*[F.lit(x) for k, n in parts.items() for x in (k, n)]) if parts else F.create_map().cast("map<string,int>")
    placed = placed.withColumn("block", F.floor(F.col("start") / block_chars)).withColumn("share", F.element_at(share, F.col("source")))
    placed = placed.withColumn("turn", F.col("block") % F.col("share"))
    slot = (F.floor(F.col("block") / F.col("share")) * length + F.col("first")).alias("slot")
    # The schedule has one row per slot of a cycle, whatever the size of the corpus.
    return placed.join(F.broadcast(turns.drop("share")), ["source", "turn"]).select("doc_id", "source", "block", slot, F.struct("source", "start", "draw", "tie").alias("place"))


def in_order(docs: DataFrame, **options) -> DataFrame:
    """The rows and columns of ``docs``, range-partitioned and sorted so that files written from them follow the mixture."""
    of = F.struct(F.col("doc_id").alias("id"), F.col("place.tie").alias("text")).alias("of")
    placed = staged(mix(docs, **options).select(of, F.struct("slot", "place").alias("at")).dropDuplicates(["of"]), "mix-order")
    rows = packed(docs).join(placed, F.struct(F.col("key.id"), F.col("key.text")).eqNullSafe(F.col("of")), "left")
    return rows.repartitionByRange("at").sortWithinPartitions("at").select("doc.*")

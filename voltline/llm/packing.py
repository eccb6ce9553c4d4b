"""Packing documents into training sequences of a fixed length.

A document fills whole sequences as long as it can; what is left of it is
shorter than a sequence.  How these rests go together is worked out from their
histogram alone: all combinations of up to three lengths that fill a sequence
exactly are listed, non-negative least squares finds how often each should be
used to match the histogram, and the counts are rounded down.  The few rests
that remain are packed greedily, longest first, and cut where nothing else
fits.  So only the very last sequence needs padding.

The plan names ranges of documents of equal length, so its size depends on the
length of a sequence and not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.llm.common import staged
from voltline.llm.token_files import REMEMBERED, Pieces
from voltline.session import ship_by_value

ship_by_value(__name__)

#: Combinations that a round of the least-squares solver may add.
ADDED = 64
#: Documents turned into one output batch.
BATCH = 500
PIECES = "array<struct<start:long,length:long,sequence_id:long,offset:long>>"


def combinations(present: np.ndarray, window: int) -> np.ndarray:
    """All sets of two or three lengths that fill ``window``, one a row, the longest first and 0 for none."""
    known = np.zeros(window + 1, bool)
    known[present] = known[0] = True
    found = [np.zeros((0, 3), int)]
    for a in present[::-1]:
        b = np.arange(min(a, window - a) + 1)
        c = window - a - b
        fits = (c <= b) & known[b] & known[c]
        found.append(np.stack([np.full(fits.sum(), a), b[fits], c[fits]], 1))
    return np.concatenate(found)


def repeats(sets: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination so that lengths are used as often as the histogram says.

    Non-negative least squares by active sets.  Every round adds the
    combinations that reduce the error most, no two of which share a length,
    solves for all active ones, and drops those that turn negative.  It ends
    when rounding would lose more than another round can gain.
    """
    counts, active = np.zeros(len(sets)), np.zeros(0, int)
    weight, added, least = np.sqrt((sets > 0).sum(1)), ADDED, np.inf
    left = histogram.astype(float)
    while len(sets):
        gain = left[sets].sum(1) / weight
        gain[active] = 0
        new, taken = [], set()
        for i in np.argsort(-gain)[: ADDED * ADDED]:
            lengths = set(sets[i].tolist()) - {0}
            if gain[i] <= 1e-6 * histogram.max() or len(new) == added:
                break
            if not lengths & taken:
                new.append(i)
                taken |= lengths
        if not new:
            break
        trial = np.concatenate([active, new]).astype(int)
        while len(trial):
            use = np.zeros((len(histogram), len(trial)))
            np.add.at(use, (sets[trial], np.arange(len(trial))[:, None]), 1)
            use[0] = 0
            solved = np.linalg.solve(use.T @ use + 1e-9 * np.eye(len(trial)), use.T @ histogram)
            if (solved > 0).all():
                break
            trial = trial[solved > 0]
        if not len(trial):
            break
        rest = histogram - use @ solved
        error = (rest**2).sum()
        if error < least:
            active, left, counts = trial, rest, np.zeros(len(sets))
            counts[active] = solved
        if np.abs(left).sum() <= len(active) or added == 1 and error > 0.999 * least:
            break
        if error > 0.999 * least:
            added = max(1, added // 4)
        least = min(error, least)
    return counts


class Plan:
    """Which piece of which document goes where, for ranges of documents.

    ``rows`` has ``(rest, low, high, start, length, sequence, offset)``: of
    the documents with a rest of ``rest`` ids, those numbered ``low`` to
    ``high`` (exclusive) put ``length`` ids from ``start`` on into a sequence
    each, the first of them into ``sequence``.
    """

    def __init__(self, histogram: np.ndarray) -> None:
        self.window = len(histogram)
        self.left = histogram.astype(np.int64)
        self.stock = [[(n, 0, int(c), 0)] if c else [] for n, c in enumerate(histogram)]
        self.rows: list[tuple[int, ...]] = []
        self.sequences = 0
        sets = combinations(np.flatnonzero(self.left), self.window)
        counts = repeats(sets, self.left)
        for i in np.argsort(-counts)[: (counts >= 1).sum()]:
            lengths = [int(n) for n in sets[i] if n]
            self.fill(lengths, min(int(counts[i]), self.most(lengths)))
        while self.left.any():
            self.fill(*self.greedy())

    def most(self, lengths: list[int]) -> int:
        """How many sequences of these lengths the stock allows."""
        return min(int(self.left[n]) // k for n, k in Counter(lengths).items())

    def greedy(self) -> tuple[list[int], int, int]:
        """The longest rests that fit, and the longest other one to cut if room remains."""
        left, lengths, room = self.left.copy(), [], self.window
        while room and (fitting := np.flatnonzero(left[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            left[fitting[-1]] -= 1
            room -= lengths[-1]
        cut = int(np.flatnonzero(left)[-1]) if room and left.any() else 0
        return lengths, self.most(lengths + [cut] * bool(cut)), cut

    def fill(self, lengths: list[int], times: int, cut: int = 0) -> None:
        """Fill ``times`` sequences with rests of these lengths and, if given, the front of one of length ``cut``."""
        offset = 0
        for length in lengths + [cut] * bool(cut):
            size, sequence, wanted = min(length, self.window - offset), self.sequences, times
            self.left[length] -= times
            while wanted:
                rest, low, count, start = self.stock[length].pop()
                taken = min(count, wanted)
                if taken < count:
                    self.stock[length].append((rest, low + taken, count - taken, start))
                self.rows.append((rest, low, low + taken, start, size, sequence, offset))
                if size < length:
                    self.stock[length - size].append((rest, low, taken, start + size))
                    self.left[length - size] += taken
                sequence, wanted = sequence + taken, wanted - taken
            offset += size
        self.sequences += times


class Places:
    """Looks up the pieces of a rest in the rows of a plan."""

    def __init__(self, rows: list[tuple[int, ...]]) -> None:
        self.ranges: dict[tuple[int, int], tuple[list, list]] = {}
        for rest, low, _, start, length, sequence, offset in sorted(rows):
            lows, found = self.ranges.setdefault((rest, start), ([], []))
            lows.append(low)
            found.append((length, sequence - low, offset))

    def of(self, rest: int, number: int) -> Iterator[tuple[int, int, int, int]]:
        """``(start, length, sequence, offset)`` of every piece, in order."""
        start = 0
        while start < rest:
            lows, found = self.ranges[rest, start]
            length, shift, offset = found[bisect_right(lows, number) - 1]
            yield start, length, number + shift, offset
            start += length


def encode(docs: DataFrame, tokenizer_file: str, window: int, end_id: int, memory: Broadcast) -> DataFrame:
    """Token ids of every document with the end id, as little-endian unsigned 32-bit integers.

    ``rest`` is what exceeds whole windows.  Within its ``part`` (the task that
    wrote it) a document has a ``number`` among those of equal rest and follows
    ``wholes`` whole windows.  Each Python worker keeps the pieces it has
    encoded in its own copy of ``memory``, an empty dictionary.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = memory.value.get("pieces") or memory.value.setdefault("pieces", Pieces(tokenizer_file))
        part, numbers, wholes = TaskContext.get().partitionId(), Counter(), 0
        for whole in batches:
            for i in range(0, whole.num_rows, BATCH):
                batch, rows = whole.slice(i, BATCH), []
                if len(pieces) > REMEMBERED:
                    pieces.clear()
                for text in batch.column(1):
                    ids = pieces.encode(text.as_py()) + end
                    size, rest = divmod(len(ids) // 4, window)
                    rows.append((ids, part, rest, numbers[rest], wholes))
                    numbers[rest] += 1
                    wholes += size
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "ids", "part", "rest", "number", "wholes"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, part long, rest long, number long, wholes long")


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Every piece of every document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's ids before the piece and ``offset`` those
    before it in its sequence; ``ids`` are little-endian unsigned 32-bit
    integers.  Null texts count as empty: they have only the end id.  Rows that
    share a ``doc_id`` are packed as documents of their own.
    """
    memory = docs.sparkSession.sparkContext.broadcast({})
    rows = staged(encode(docs, tokenizer_file, window, end_id, memory), "packing-ids")
    counts = rows.groupBy("part", "rest").agg(F.count("*").alias("count"), F.sum(F.expr(f"length(ids) div {4 * window}")).alias("whole"))
    counts = staged(counts, "packing-counts")
    earlier = lambda column, among: F.sum(column).over(among.orderBy("part")) - F.col(column)
    wholes = counts.groupBy("part").agg(F.sum("whole").alias("whole"))  # one row per written file
    wholes = wholes.select("part", earlier("whole", Window.partitionBy()).alias("wholes_before"))
    before = counts.select("part", "rest", earlier("count", Window.partitionBy("rest")).alias("before"))
    # Written, so that Spark knows its size and only broadcasts it if it is small.
    before = staged(before.join(wholes, "part"), "packing-offsets")

    histogram, first = np.zeros(window, np.int64), 0
    for row in counts.groupBy("rest").agg(F.sum("count").alias("count"), F.sum("whole").alias("whole")).collect():  # at most one row per length
        histogram[row["rest"]] = row["count"]
        first += row["whole"]
    histogram[0] = 0
    planned = docs.sparkSession.sparkContext.broadcast(Plan(histogram).rows)

    @F.arrow_udf(PIECES)
    def pieces(size: pa.Array, rest: pa.Array, number: pa.Array, whole: pa.Array) -> pa.Array:
        memory.value.clear()  # all texts are encoded
        places, ends, found = Places(planned.value), [0], []
        for n, r, i, w in zip(*(c.to_pylist() for c in (size, rest, number, whole))):
            found += [(k * window, window, w + k, 0) for k in range(n // window)]
            found += [(n - r + start, length, first + sequence, offset) for start, length, sequence, offset in places.of(r, i)]
            ends.append(len(found))
        columns = [pa.array(c, pa.int64()) for c in zip(*found)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "sequence_id", "offset"]))

    rows = rows.join(before, ["part", "rest"]).withColumn("doc_tokens", F.expr("length(ids) div 4"))
    # Not deterministic to the optimizer, which would otherwise also run it in a filter of its own.
    places = pieces.asNondeterministic()("doc_tokens", "rest", F.col("number") + F.col("before"), F.col("wholes") + F.col("wholes_before"))
    each = rows.select("doc_id", "ids", "doc_tokens", places.alias("places")).select("doc_id", "ids", "doc_tokens", F.inline("places"))
    return each.select(
        "doc_id", "start", "length", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
        "doc_tokens", "sequence_id", "offset",
    )

"""Finding benchmark items inside documents, small edits included.

The q-gram lemma bounds what an edited copy must still share: an item of ``m``
characters found with at most ``k`` edits has at least ``m - q + 1 - k * q`` of
its q-grams in the document, on neighbouring diagonals (document position minus
item position).  So each document is scanned once, shared q-grams are counted in
overlapping bands of diagonals, and only bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.llm.common import packed, row_key
from voltline.session import ship_by_value

ship_by_value(__name__)

#: Length of the shared character sequences.
Q = 10
#: Edits allowed per character of an item.
EDITS = 0.06
#: Largest benchmark that one index holds; larger ones are searched part by part.
INDEX_CHARS = 20_000_000
_FACTOR = 0x9E3779B97F4A7C15
#: UTF-16 units of plain text by those of a text: lower case, and a space for all but letters and digits.
_PLAIN = np.array([ord(c.lower()[0]) if c.isalnum() or 0xD800 <= ord(c) < 0xE000 else 32 for c in map(chr, range(1 << 16))], np.uint16)


def plain(text: str | None) -> np.ndarray:
    """UTF-16 units of a text in lower case, every run of characters other than letters and digits as one space."""
    units = _PLAIN[np.frombuffer((text or "").encode("utf-16-le", "surrogatepass"), "<u2")]
    gap = np.append(units == 32, True)
    return units[~gap[:-1] | (~gap[1:] & (np.arange(len(units)) > 0))] if len(units) else units


def as_text(units: np.ndarray) -> str:
    return units.astype("<u2").tobytes().decode("utf-16-le", "surrogatepass")


def gram_hashes(units: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q units at every position."""
    n = len(units) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, out, done, width, block = _FACTOR, None, 0, 1, units.astype(np.uint64)
    while width <= Q:  # blocks of 1, 2, 4, ... units, joined to Q
        factor = np.uint64(power)
        if Q & width:
            part = block[done : done + n]
            out = part.copy() if out is None else out * factor + part
            done += width
        if 2 * width <= Q:
            block = block[: len(block) - width] * factor + block[width:]
        power, width = power * power % (1 << 64), 2 * width
    return out ^ (out >> np.uint64(29))


def edits_allowed(size: int) -> int:
    """Edits allowed in an item, kept low enough for the lemma to demand at least one shared q-gram."""
    return max(0, min(int(size * EDITS), (size - Q) // Q))


@dataclass
class Index:
    """Items by id and plain text, and where each of their q-grams occurs."""

    items: list[tuple[int, str]]

    def __post_init__(self) -> None:
        units = [(i, plain(t)) for i, t in self.items]
        self.items = [(i, as_text(u)) for i, u in units if len(u)]
        hashes = [gram_hashes(u) for _, u in units if len(u)]
        sizes = [len(h) for h in hashes]
        grams = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.at = np.concatenate([np.arange(n) for n in sizes] or [np.empty(0, int)])[order]
        self.grams, first = np.unique(grams[order], return_index=True)
        self.first = np.append(first, len(grams))
        self.shift = np.uint64(64 - 22)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams >> self.shift] = True
        self.edits = np.array([edits_allowed(len(t)) for _, t in self.items], int)
        self.need = np.array([max(1, len(t) - Q + 1 - k * Q) for (_, t), k in zip(self.items, self.edits)], int)
        self.short = [k for k, (_, t) in enumerate(self.items) if len(t) < Q]
        # A stretch as long as the longest match, cut into windows of the shortest, has this many shared q-grams in one.
        spans = np.array(sizes, int) + self.edits
        self.window, self.reach = (int(spans[spans > 0].min()), int(spans.max())) if len(grams) else (1, 1)
        self.dense = int((-(-self.need // -(-np.maximum(spans, 1) // self.window))).min()) if len(grams) else 1

    def crowded(self, shared: np.ndarray) -> np.ndarray:
        """Positions of shared q-grams near enough to a window that holds as many as a match must."""
        sums = np.concatenate([[0], np.cumsum(shared)])
        full = sums[self.window :] - sums[: -self.window] >= self.dense if len(shared) > self.window else sums[-1:] >= self.dense
        if not full.any():
            return np.empty(0, int)
        near = np.concatenate([[0], np.cumsum(full)])
        places = np.flatnonzero(shared)
        last = np.minimum(places + self.reach, len(full))
        first = np.clip(places - self.window - self.reach, 0, len(full))
        return places[near[last] > near[np.minimum(first, last)]]

    def candidates(self, units: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, first diagonal, last diagonal)`` of the bands that hold enough shared q-grams."""
        if not len(self.grams) or len(units) < Q:
            return []
        hashes = gram_hashes(units)
        places = self.crowded(self.maybe[hashes >> self.shift])
        if not len(places):
            return []
        found = np.searchsorted(self.grams, hashes[places])
        found[found == len(self.grams)] = 0
        same = self.grams[found] == hashes[places]
        places, found = places[same], found[same]
        counts = self.first[found + 1] - self.first[found]
        ends = np.cumsum(counts)
        if not len(ends):
            return []
        post = np.arange(ends[-1]) - np.repeat(ends - counts, counts) + np.repeat(self.first[found], counts)
        item, diagonal = self.item[post], np.repeat(places, counts) - self.at[post]
        # Bands are twice as wide as the drift and overlap by half, so one of them holds all of a match.
        step = self.edits[item] + 1
        band = diagonal // step
        out = []
        keys = np.concatenate([item * (1 << 40) + band + (1 << 30), item * (1 << 40) + band - 1 + (1 << 30)])
        for key, n in zip(*np.unique(keys, return_counts=True)):
            k, b = int(key) >> 40, (int(key) & ((1 << 40) - 1)) - (1 << 30)
            if n >= self.need[k]:
                width = int(self.edits[k]) + 1
                out.append((k, b * width, (b + 2) * width - 1))
        return out

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(item id, start, edits)`` of every item in a text, best place first found; start counts in the plain text."""
        units = plain(text)
        bands, best = self.candidates(units), {}
        if not bands and not self.short:
            return []
        text = as_text(units)
        for k in self.short:
            if (at := f" {text} ".find(f" {self.items[k][1]} ")) >= 0:
                best[k] = (0, at)
        for k, low, high in bands:
            item = self.items[k][1]
            if k in best and best[k][0] == 0:
                continue
            limit = int(self.edits[k])
            at = text.find(item, max(0, low), max(0, high) + len(item))
            edits, at = (0, at) if at >= 0 else aligned(item, text, low, high, limit)
            if edits <= limit and (k not in best or (edits, at) < best[k]):
                best[k] = (edits, at)
        return [(self.items[k][0], at, edits) for k, (edits, at) in sorted(best.items())]


def aligned(item: str, text: str, low: int, high: int, limit: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text``, within the diagonals ``low - limit`` to ``high + limit``.

    Returns the edits (``limit + 1`` if there are more) and about where the stretch starts.
    """
    low, width = low - limit, high - low + 2 * limit + 1
    units = lambda t: np.frombuffer(t.encode("utf-16-le", "surrogatepass"), "<u2")
    codes = units(text)
    padded = np.zeros(len(item) + width, np.int64)
    begin, end = max(0, low), min(len(codes), low + len(padded))
    padded[begin - low : max(begin, end) - low] = codes[begin : max(begin, end)]
    ramp = np.arange(width)
    row = np.zeros(width, np.int64)  # a match may start on any diagonal
    for i, c in enumerate(units(item)):
        diagonal = row + (padded[i : i + width] != c)
        above = np.append(row[1:] + 1, limit + 1)
        row = np.minimum(diagonal, above)
        row = np.minimum.accumulate(row - ramp) + ramp  # extra characters in the text
        if row.min() > limit:
            return limit + 1, 0
    return int(row.min()), max(0, low + int(row.argmin()))


def find_items(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document and benchmark item found in it: ``keep`` columns, ``item_id, start, edits``.

    Case, punctuation and white space are ignored.  Items shorter than a
    q-gram must occur exactly, as whole words.  Empty and null texts match
    nothing.  The benchmark is read and indexed in parts of bounded size, each
    sent to the executors once; every document is searched for all of them.
    """
    rows = docs.select("text", *keep)
    schema = ", ".join([f"`{c}` {t}" for c, t in rows.dtypes[1:]] + ["item_id long, start int, edits int"])
    return reduce(DataFrame.union, [_search(rows, part, keep, schema) for part in _parts(benchmark)])


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of bounded size, one at a time; at least one list."""
    part, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text").toLocalIterator():
        if size + len(row["text"]) > INDEX_CHARS and part:
            yield part
            part, size = [], 0
        part.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield part


def _search(rows: DataFrame, items: list[tuple[int, str]], keep: list[str], schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast({"items": items})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "index" not in shared.value:  # built once by each Python worker
            shared.value["index"] = Index(shared.value["items"])
        index = shared.value["index"]
        for batch in batches:
            hits = [(i, *hit) for i, text in enumerate(batch.column(0)) for hit in index.find(text.as_py())]
            if hits:
                at, item, start, edits = zip(*hits)
                own = batch.take(pa.array(at, pa.int64())).columns[1:]
                yield pa.RecordBatch.from_arrays([*own, pa.array(item, pa.int64()), pa.array(start, pa.int32()), pa.array(edits, pa.int32())], [*keep, "item_id", "start", "edits"])

    return rows.mapInArrow(run, schema)


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_items(docs.select("text", row_key().alias("leak")), benchmark, ["leak"]).select("leak").distinct()
    return packed(docs).join(leaks, F.col("key").eqNullSafe(F.col("leak")), "left_anti").select("doc.*")

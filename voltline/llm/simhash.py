"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Links are found by meeting in the middle: two fingerprints at most ``d`` bits
apart have a common value within half of ``d`` of each, so every distinct
fingerprint is written out with all its variants in that radius and variants
meet in a shuffle.  The group of a variant is small by construction (64 choose
the radius), whatever the number of copies in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.llm.common import staged
from voltline.llm.components import components
from voltline.session import ship_by_value

ship_by_value(__name__)


def fingerprint(text: bytes | None, size: int) -> int:
    """The 64-bit SimHash of a UTF-8 text over its ``size``-word shingles, as a signed integer."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    line, n = b" ".join(parts), max(1, len(parts) - size + 1)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = (ends - np.fromiter(map(len, parts), np.int64, len(parts)) - 1)[:n].tolist()
    stops = (ends[min(size, len(parts)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        ones += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3) -> DataFrame:
    """``(id, content, fingerprint)`` of every row, ``content`` being a hash of the text; texts without a word, null ones too, have fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), size) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], ["id", "content", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), content(text_col).alias("content"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, content long, fingerprint long")


def content(text_col: str = "text") -> Column:
    """A hash that tells texts apart, null from empty too."""
    return F.xxhash64(F.col(text_col), F.col(text_col).isNull())


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join exactly those distinct fingerprints connected by steps of ``max_bits`` or fewer.

    All members of a variant's group lie within the bit distance of a member
    in the inner half of the radius, so a star around the smallest such member
    connects what pairs would, without writing out the pairs.
    """
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    masks = [sum(1 << b for b in bits) for r in range(outer + 1) for bits in combinations(range(64), r)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    variants = variants.select("fingerprint", F.expr("fingerprint ^ mask").alias("variant"))
    near = F.bit_count(F.expr("fingerprint ^ variant")) <= inner
    centre = F.min(F.when(near, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    met = variants.select(F.col("fingerprint").alias("a"), centre.alias("b")).where("a <> b")
    return met.distinct().where(F.bit_count(F.expr("a ^ b")) <= max_bits)


def grouped(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, max_bits: int = 2) -> DataFrame:
    """``id, content, fingerprint, component_id`` and ``root`` of every row.

    ``root`` is the smallest fingerprint reachable over links and names the
    component even where no member has an id.
    """
    prints = staged(fingerprints(docs, id_col, text_col, size), "fingerprints")
    roots = components(links(prints, max_bits))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = staged(rooted.join(lowest, "root").select("fingerprint", "component_id", "root"), "components")
    return prints.join(named, "fingerprint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprint links,
    the document's own included.  Documents without words share fingerprint 0
    and so one component.  Rows with a null id keep their row and take the
    component of their fingerprint, null if no member has an id.
    """
    return grouped(docs, id_col, text_col, size, max_bits).select("id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, size: int = 3, max_bits: int = 2) -> DataFrame:
    """One document per group of near copies, all columns kept: that with the smallest id.

    Rows without an id come last, and of rows that share an id, one stays.
    """
    same = F.struct(F.col("id").isNull().alias("none"), "id", "content")
    copies = staged(grouped(docs, size=size, max_bits=max_bits).groupBy("root", same.alias("row")).agg(F.count("*").alias("copies")), "near-copies")
    first = copies.groupBy("root").agg(F.min("row").alias("first")).select("first")
    own = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").cast("long").alias("id"), content().alias("content"))
    rows = docs.select(F.struct("*").alias("doc"), own.alias("own"))
    rows = rows.join(first, F.col("own").eqNullSafe(F.col("first")), "left_semi")
    repeated = copies.where("copies > 1").select("row")
    if not repeated.isEmpty():  # the same row loaded more than once
        again = F.col("own").eqNullSafe(F.col("row"))
        rows = rows.join(repeated, again, "left_anti").union(rows.join(repeated, again, "left_semi").dropDuplicates(["own"]))
    return rows.select("doc.*")

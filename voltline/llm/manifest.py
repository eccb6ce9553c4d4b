"""Merkle manifest of a dataset: digests that prove which rows a table holds.

Rows are leaves of one hash tree per group, and the groups' roots are leaves of
the tree of the whole dataset.  A node is the SHA-256 of up to three children.

Trees are built as append logs.  Each builder takes an aligned block of leaves,
so its subtree is full whatever lies to its right, and writes every node as
soon as it is complete, children before their parent.  The place of any node in
such a log follows from the sizes of the subtrees before it, so the siblings
that prove a leaf are read from their places and never searched for.  Block
roots are the leaves of the next tier of builders.  No task sees more than one
block of a group, however large the group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.llm.common import staged
from voltline.session import ship_by_value

ship_by_value(__name__)

#: Children of a node, and levels of a builder's subtree.
RUN, LEVELS = 3, 5
BLOCK = RUN**LEVELS
#: Stands for the node itself among the children of its parent.
SELF = "*"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a row's fields, each as its UTF-8 length and text; a null field is ``-``."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def node(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a builder's subtree."""
    levels = 0
    while levels < LEVELS and leaves > RUN**levels:
        levels += 1
    return levels


def position(level: int, index: int, leaves: int) -> int:
    """Where a log of ``leaves`` leaves holds a node.

    Before the node's last leaf stand all subtrees that were complete by then;
    after that leaf one node follows per level.
    """
    last = min((index + 1) * RUN**level, leaves) - 1
    return sum(last // RUN**k for k in range(LEVELS + 1)) + level


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of a subtree in the order in which they are completed."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        runs[level].append(digest)
        if level < levels and len(runs[level]) == RUN:
            close(level)

    def close(level: int) -> None:
        children, runs[level] = runs[level], []
        complete(level + 1, node(children))

    for digest in leaves:
        complete(0, digest)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def sibling_steps(log: Sequence[str], leaves: int, levels: int) -> list[list[str]]:
    """For every leaf of a log the inputs of the hashes above it, with ``SELF`` in place of the node itself."""
    by_level = []
    for level in range(levels):
        width = -(-leaves // RUN**level)
        digests = [log[position(level, index, leaves)] for index in range(width)]
        runs = [digests[i - i % RUN : i - i % RUN + RUN] for i in range(width)]
        by_level.append(["".join(SELF if j == i % RUN else d for j, d in enumerate(run)) for i, run in enumerate(runs)])
    return [[steps[i // RUN**level] for level, steps in enumerate(by_level)] for i in range(leaves)]


@F.arrow_udf(T.ArrayType(T.StringType()))
def _log(digests: pa.Array, leaves: pa.Array) -> pa.Array:
    return pa.array([append_log(d.as_py(), height(n.as_py())) for d, n in zip(digests, leaves)], pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _steps(log: pa.Array, size: pa.Array, leaves: pa.Array) -> pa.Array:
    found = [sibling_steps(x.as_py(), s.as_py(), height(n.as_py())) for x, s, n in zip(log, size, leaves)]
    return pa.array(found, pa.list_(pa.list_(pa.string())))


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``index`` within its ``tree``, in the given order, and the tree's number of ``leaves``.

    Rows are range-partitioned, so a large tree spreads over many tasks; only
    counts by tree and partition are summed up.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(rows.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("count"))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part")) - F.col("count")
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("leaves"))
    joined = rows.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return joined.withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "of", "in", "shift")


def build(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees, a table per tier of builders, the lowest first.

    ``nodes`` has ``tree, index, leaves`` and ``leaf``, a struct with the
    ``digest``.  A log row has ``tree``, ``block``, the tree's ``leaves`` on this
    tier, the block's ``rows`` in order and its ``log``.
    """
    most, tiers = nodes.agg(F.max("leaves")).first()[0] or 0, []
    while not tiers or most > 1:
        rows = F.array_sort(F.collect_list(F.struct("index", "leaf")))
        blocks = nodes.groupBy("tree", F.expr(f"index div {BLOCK}").alias("block")).agg(F.first("leaves").alias("leaves"), rows.alias("rows"))
        tiers.append(staged(blocks.withColumn("log", _log(F.col("rows.leaf.digest"), F.col("leaves"))), "manifest-log"))
        nodes = tiers[-1].select("tree", F.col("block").alias("index"), F.expr(f"(leaves + {BLOCK - 1}) div {BLOCK}").alias("leaves"), F.struct(F.element_at("log", -1).alias("digest")).alias("leaf"))
        most = -(-most // BLOCK)
    return tiers


def roots(tiers: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of every tree."""
    return tiers[-1].select("tree", F.element_at("log", -1).alias("digest"))


def proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, leaf, path, top`` of every leaf; ``above`` has ``tree, path, top`` of every tree.

    ``path`` lists the inputs of the hashes from the leaf to the root, with
    ``SELF`` in place of the node itself; it continues into the tree's own path.
    """
    above = above.withColumn("index", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        above = above.select(F.col("tree").alias("of"), F.col("index").alias("in"), F.col("path").alias("rest"), "top")
        blocks = tier.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
        # Not deterministic to the optimizer, which would otherwise also run it in a filter of its own.
        steps = _steps.asNondeterministic()(F.col("log"), F.size("rows"), F.col("leaves"))
        each = blocks.select("tree", "rest", "top", "rows", steps.alias("steps"))
        each = each.select("tree", "rest", "top", F.inline(F.arrays_zip(F.col("rows").alias("row"), "steps")))
        above = each.select("tree", F.col("row.index").alias("index"), F.col("row.leaf").alias("leaf"), F.concat("steps", "rest").alias("path"), "top")
    return above.drop("index")


def manifest(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, str | None]:
    """Proofs of all rows, and the root of the dataset (None without rows).

    ``rows`` has ``tree`` (the group, may be null), ``leaf`` (a struct with the
    ``digest`` and anything to be carried along) and the ``order`` columns,
    which are dropped; rows that tie in them follow their digests.  Groups are
    ordered by name, null first.  In the result ``top`` is the group's root.
    """
    rows = staged(rows.select("tree", "leaf", *order), "manifest-leaves").withColumn("digest", F.col("leaf.digest"))
    groups = build(numbered(rows, [*order, "digest"]).select("tree", "index", "leaves", "leaf"))
    tops = roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.struct("digest", F.col("tree").alias("name")).alias("leaf"))
    whole = build(numbered(tops, ["name"]).select("tree", "index", "leaves", "leaf"))
    root = roots(whole).first()
    start = roots(whole).select("tree", F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("top"))
    above = proofs(whole, start).select(F.col("leaf.name").alias("tree"), "path", F.col("leaf.digest").alias("top"))
    return proofs(groups, above), root["digest"] if root else None


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.replace(step, F.lit(SELF), below), 256))


def siblings(path: Column) -> Column:
    """The digests that a path adds to the leaf, from the leaf up and left to right, as one text."""
    return F.replace(F.array_join(path, ""), F.lit(SELF), F.lit(""))

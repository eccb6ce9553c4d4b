"""Evaluate expensive per-row expressions once.

Catalyst pushes a filter below the projections under it by substituting
each referenced column with the expression that defines it.  For cheap
columns that is a win; for a parse result (regular expressions,
higher-order functions) referenced many times, the filter ends up
re-evaluating the parse once per reference.  Producing such columns
through a generator (``inline`` of a one-element array of structs) keeps
them as plain attributes: filters on them stay above the generator and
the parse runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``columns`` (replacing same-named ones), each evaluated once per row."""
    keep = [c for c in df.columns if c not in columns and c not in drop]
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select(*keep, F.inline(packed))

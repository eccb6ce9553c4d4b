"""Column profiles and the treatment for training that follows from them.

One pass gives every column's nulls, distinct values and quantiles, from
mergeable sketches, so nothing is sorted and no column is shuffled.  The
treatment depends on these figures and the type alone, never on the name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.operators.training import column_transforms, with_time_features

#: Whole numbers with at most so many distinct values, in at least this many times as many rows, are codes.
MOST_CODES, ROWS_PER_CODE = 12, 20
#: A tail is long if the 95 % quantile is so many times as far from the median as the 5 % quantile.
LONG_TAIL = 4
#: Standard error of distinct counts.
DISTINCT_ERROR = 0.01


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column, n_nulls, n_distinct, p05, p50, p95, treatment``.

    NaN counts as null.  ``treatment`` is ``none`` for columns with at most one
    distinct value, else ``time``, ``category``, ``log`` for numbers with a long
    tail to the right, or ``number``.
    """
    values, figures = {}, []
    for i, name in enumerate(columns):
        kind, value = df.schema[name].dataType, F.col(f"`{name}`")
        values[f"v{i}"] = F.when(~F.isnan(value), value) if isinstance(kind, (T.DoubleType, T.FloatType)) else value
    df = df.select(*[value.alias(c) for c, value in values.items()])
    for i, name in enumerate(columns):
        value, numeric = F.col(f"v{i}"), isinstance(df.schema[f"v{i}"].dataType, T.NumericType)
        number = value.cast("double") if numeric else F.lit(None).cast("double")
        figures.append(F.struct(
            F.lit(name).alias("column"),
            F.count_if(value.isNull()).alias("n_nulls"),
            F.approx_count_distinct(value, DISTINCT_ERROR).alias("n_distinct"),
            (F.min(value) < F.max(value)).alias("varies"),
            F.percentile_approx(number, [0.05, 0.5, 0.95], 10_000).alias("q"),
            F.min(number).alias("least"),
            F.coalesce(F.bool_and(number == F.floor(number)), F.lit(False)).alias("whole"),
            F.count(value).alias("n_values"),
            F.lit("number" if numeric else "time" if isinstance(df.schema[f"v{i}"].dataType, T.DatetimeType) else "category").alias("kind"),
        ))
    found = df.agg(F.array(*figures).alias("columns")).select(F.inline("columns"))
    quantile = lambda i: F.get("q", F.lit(i))
    return found.select("column", "n_nulls", "n_distinct", quantile(0).alias("p05"), quantile(1).alias("p50"), quantile(2).alias("p95"), _treatment(quantile).alias("treatment"))


def _treatment(quantile) -> Column:
    codes = F.col("whole") & (F.col("n_distinct") <= MOST_CODES) & (F.col("n_values") >= ROWS_PER_CODE * F.col("n_distinct"))
    tail = (F.col("least") >= 0) & (quantile(2) - quantile(1) > LONG_TAIL * (quantile(1) - quantile(0)))
    return (
        F.when(~F.coalesce("varies", F.lit(False)), "none")
        .when(F.col("kind") != "number", F.col("kind"))
        .when(codes, "category")
        .when(F.coalesce(tail, F.lit(False)), "log")
        .otherwise("number")
    )


def treat(df: DataFrame, treatments: Mapping[str, str]) -> tuple[DataFrame, list]:
    """The frame with its columns as the treatments ask, and the pipeline stages that make ``features`` of them."""
    of = lambda kind: [c for c, t in treatments.items() if t == kind]
    logs = {f"{c}__log": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in of("log")}
    df, times = with_time_features(df.withColumns(logs) if logs else df, of("time"))
    return df, column_transforms(of("number") + list(logs) + times, of("category"))

"""Model scoring steps: RBF support-vector margins and logistic probabilities.

The support-vector model is side data of fixed, checked size.  It is read
once, shipped to executors as a broadcast variable and applied to Arrow
batches with NumPy, because a kernel sum over every support vector is a
dense matrix computation that column expressions would run interpreted.
The logistic model is a short weighted sum, so it stays a column expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.session import ship_by_value

#: Largest support-vector table loaded as side data.
MAX_SUPPORT_VECTORS = 200_000
#: Rows, and support vectors, that are compared at once.
_ROWS_PER_BLOCK = 512


def load_svm(svm_vectors: DataFrame, limit: int = MAX_SUPPORT_VECTORS) -> dict:
    """Support vectors, dual coefficients, gamma and intercept as NumPy arrays.

    Refuses tables above ``limit`` rows rather than collecting them.
    """
    fetched = svm_vectors.select("sv_id", "sv", "dual_coef", "gamma", "intercept").limit(limit + 1).collect()
    if len(fetched) > limit:
        raise ValueError(f"support-vector table has more than the side-data limit of {limit} rows")
    rows = sorted(fetched, key=lambda r: r["sv_id"])
    if not rows:
        raise ValueError("support-vector table is empty")
    gammas = {r["gamma"] for r in rows}
    intercepts = {r["intercept"] for r in rows}
    if len(gammas) != 1 or len(intercepts) != 1:
        raise ValueError("gamma and intercept must be equal on every support-vector row")
    return {
        "sv": np.array([r["sv"] for r in rows], dtype=np.float64),
        "coef": np.array([r["dual_coef"] for r in rows], dtype=np.float64),
        "gamma": float(rows[0]["gamma"]),
        "intercept": float(rows[0]["intercept"]),
    }


def rbf_margin(x: np.ndarray, model: dict) -> np.ndarray:
    """intercept + sum_i coef_i * exp(-gamma * ||x - sv_i||^2) for each row of x."""
    sv, coef, gamma = model["sv"], model["coef"], model["gamma"]
    out = np.full(len(x), model["intercept"], dtype=np.float64)
    for start in range(0, len(x), _ROWS_PER_BLOCK):
        block = x[start : start + _ROWS_PER_BLOCK]
        for first in range(0, len(sv), _ROWS_PER_BLOCK):
            vectors = slice(first, first + _ROWS_PER_BLOCK)
            diff = block[:, None, :] - sv[None, vectors, :]
            dist = np.einsum("ijk,ijk->ij", diff, diff)
            out[start : start + len(block)] += np.exp(-gamma * dist) @ coef[vectors]
    return out


def score_decision_function(
    spark: SparkSession, rows: DataFrame, model: dict, features: str = "features", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``prediction``, the RBF margin of the ``features`` array; null when a feature is null."""
    bmodel = spark.sparkContext.broadcast(model)
    keep = tuple(keep)
    n_features = model["sv"].shape[1]
    src = rows.select(*keep, F.col(features).alias("_x"))
    schema = T.StructType([src.schema[c] for c in keep] + [T.StructField("prediction", T.DoubleType(), True)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = bmodel.value
        for batch in batches:
            feats = batch.column(batch.schema.get_field_index("_x"))
            n = batch.num_rows
            lengths = feats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            good = (lengths == n_features) & feats.is_valid().to_numpy(zero_copy_only=False)
            x = np.full((n, n_features), np.nan)
            idx = np.nonzero(good)[0]
            if len(idx):
                # offsets index into the unsliced child array
                values = np.asarray(feats.values.fill_null(np.nan).to_numpy(zero_copy_only=False), dtype=np.float64)
                offsets = np.asarray(feats.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
                x[idx] = values[offsets[idx][:, None] + np.arange(n_features)[None, :]]
            pred = np.full(n, np.nan)
            finite = good & ~np.isnan(x).any(axis=1)
            if finite.any():
                pred[finite] = rbf_margin(x[finite], m)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            arrays.append(pa.array(pred, mask=~finite, type=pa.float64()))
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "prediction"])

    return src.mapInArrow(score, schema)


ship_by_value(__name__)

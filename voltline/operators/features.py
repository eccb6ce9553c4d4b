"""Model inputs from resampled CAN series: scaling plan, feature vectors, fault scores.

The scaler and the fault model are small fixed side tables.  They are
joined into one plan (one row per model feature) that is collected once,
checked for size, and turned into column expressions, so scoring is a
conditional aggregation per ``(log_id, second)`` plus arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest model or scaler accepted as side data.
MAX_MODEL_FEATURES = 10_000


def feature_plan(fault_model: DataFrame, scaler_params: DataFrame) -> DataFrame:
    """Per model feature: weight, whether the scaler lists it (exact text), its center and scale."""
    scaler = scaler_params.select("feature", "center", "scale")
    plan = fault_model.select("position", "feature", "weight", "intercept").join(F.broadcast(scaler), "feature", "left")
    return plan.select(
        "position", "feature", "weight", F.col("center").isNotNull().alias("in_scaler"), "center", "scale", "intercept"
    )


def collect_plan(plan: DataFrame, limit: int = MAX_MODEL_FEATURES) -> list[dict]:
    fetched = plan.limit(limit + 1).collect()
    if len(fetched) > limit:
        raise ValueError(f"feature plan has more than the side-data limit of {limit} rows")
    rows = sorted((r.asDict() for r in fetched), key=lambda r: r["position"])
    if len({r["intercept"] for r in rows}) > 1:
        raise ValueError("the model intercept must be equal on every row")
    return rows


def scaled_feature_rows(resampled: DataFrame, plan_rows: list[dict]) -> DataFrame:
    """Per ``(log_id, second)``: the model input array in model feature order.

    A scaler feature the log lacks counts as 0 before scaling; a model
    feature the scaler does not list is 0 after scaling, even when the log
    has it.
    """
    wanted = [r["feature"] for r in plan_rows if r["in_scaler"]]
    aggs = [F.max(F.when(F.col("feature") == f, F.col("value"))).alias(f"_x{i}") for i, f in enumerate(wanted)]
    keyed = resampled.groupBy("log_id", "second").agg(*(aggs or [F.count(F.lit(1)).alias("_n")]))
    slot = {f: i for i, f in enumerate(wanted)}
    items = []
    for r in plan_rows:
        if r["in_scaler"]:
            x = F.coalesce(F.col(f"_x{slot[r['feature']]}"), F.lit(0.0))
            items.append((x - F.lit(float(r["center"]))) / F.lit(float(r["scale"])))
        else:
            items.append(F.lit(0.0))
    return keyed.select("log_id", "second", F.array(*items).alias("features"))


def logistic_scores(rows: DataFrame, plan_rows: list[dict]) -> DataFrame:
    """Fault-class probability 1 / (1 + exp(-(intercept + w . x))) per row."""
    margin = F.lit(float(plan_rows[0]["intercept"]) if plan_rows else 0.0)
    for i, r in enumerate(plan_rows):
        margin = margin + F.lit(float(r["weight"])) * F.col("features").getItem(i)
    return rows.select("log_id", "second", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"))


def mean_probability(scores: DataFrame) -> DataFrame:
    """Per log: number of scored seconds and 100 times the mean probability."""
    return scores.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_seconds"), (F.avg("probability") * 100.0).alias("probability_pct")
    )


FAULT_THRESHOLD_PCT = 80.0
FAULT_LABEL, NORMAL_LABEL = "ISO Fault", "Random"


def label_by_threshold(means: DataFrame, threshold: float = FAULT_THRESHOLD_PCT) -> DataFrame:
    """'ISO Fault' when the unrounded percentage is strictly above the threshold, else 'Random'."""
    return means.select(
        "log_id",
        "probability_pct",
        F.when(F.col("probability_pct") > threshold, F.lit(FAULT_LABEL)).otherwise(F.lit(NORMAL_LABEL)).alias("verdict"),
    )

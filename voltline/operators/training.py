"""Tabular training on MLlib: split, automatic column treatment, model choice, metrics.

Splits hash the row key, so they are repeatable under any partitioning.
Column treatment is chosen by type and fitted on the train split only.
Candidates are fitted on the train split, gradient-boosted ones stop early
on the validation split, and the best by the validation objective wins.
Metrics are exact functions of the scored rows, computed with running
totals over score order (see :func:`running_totals`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLITS = (("train", 0.8), ("validation", 0.1), ("test", 0.1))
_BUCKETS = 1_000_000
EPS = 1e-15
#: Indicator columns that category values are hashed into.
CATEGORY_SLOTS = 64


def split_by_key(df: DataFrame, key: str, fractions=SPLITS, seed: int = 17) -> DataFrame:
    """Add ``split``: each key falls in one part, chosen from a hash of the key alone."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))
    expr = None
    edge = 0.0
    for name, frac in fractions[:-1]:
        edge += frac
        expr = (expr if expr is not None else F).when(u < edge, F.lit(name))
    return df.withColumn("split", expr.otherwise(F.lit(fractions[-1][0])))


def feature_columns(schema: T.StructType, exclude: Sequence[str]) -> tuple[list[str], list[str], list[str]]:
    """Input columns by treatment: numeric, categorical (strings, booleans), time."""
    numeric, categorical, times = [], [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)):
            numeric.append(f.name)
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            categorical.append(f.name)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            times.append(f.name)
    return numeric, categorical, times


def with_time_features(df: DataFrame, times: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Time columns as numbers: epoch seconds and hour of day."""
    out, names = df, []
    for c in times:
        out = out.withColumns(
            {f"{c}__epoch": F.unix_timestamp(F.col(c).cast("timestamp")).cast("double"), f"{c}__hour": F.hour(c).cast("double")}
        )
        names += [f"{c}__epoch", f"{c}__hour"]
    return out, names


def column_transforms(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    """Pipeline stages: impute and scale numbers, hash categories into ``CATEGORY_SLOTS`` indicator columns.

    Hashing needs no list of the values, of which a column like a serial
    number has as many as the table has devices.
    """
    stages = []
    num_in = list(numeric)
    imputed = [f"{c}__imp" for c in num_in]
    if num_in:
        stages.append(Imputer(inputCols=num_in, outputCols=imputed, strategy="median"))
    if categorical:
        casted = [f"{c}__str" for c in categorical]
        stages.append(_cast_to_string(categorical, casted))
        stages.append(FeatureHasher(inputCols=casted, outputCol="__categories", numFeatures=CATEGORY_SLOTS))
    if imputed:
        stages.append(VectorAssembler(inputCols=imputed, outputCol="__num", handleInvalid="keep"))
        stages.append(StandardScaler(inputCol="__num", outputCol="__num_scaled", withMean=True, withStd=True))
    parts = (["__num_scaled"] if imputed else []) + (["__categories"] if categorical else [])
    stages.append(VectorAssembler(inputCols=parts, outputCol="features", handleInvalid="keep"))
    return stages


def _cast_to_string(inputs: Sequence[str], outputs: Sequence[str]):
    """A transformer casting columns to string, so booleans index like strings."""
    from pyspark.ml.feature import SQLTransformer

    casts = ", ".join(f"CAST(`{i}` AS STRING) AS `{o}`" for i, o in zip(inputs, outputs))
    return SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")


def prepare(df: DataFrame, exclude: Sequence[str]) -> tuple[DataFrame, list]:
    """Add time features and return the frame with the transform stages for its columns."""
    numeric, categorical, times = feature_columns(df.schema, exclude)
    df, time_cols = with_time_features(df, times)
    return df, column_transforms(numeric + time_cols, categorical)


def fit_transforms(train: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)


def _classifiers(label: str) -> list:
    linear = [LogisticRegression(featuresCol="features", labelCol=label, regParam=r, elasticNetParam=e, maxIter=100)
              for r, e in ((0.0, 0.0), (0.01, 0.0), (0.1, 0.0), (0.01, 1.0), (0.03, 1.0))]
    return linear + [GBTClassifier(featuresCol="features", labelCol=label, maxIter=200, maxDepth=d, stepSize=0.1, subsamplingRate=0.7,
                                   minInstancesPerNode=10, validationIndicatorCol="__is_val", validationTol=0.001, seed=7) for d in (2, 4)]


def _regressors(label: str) -> list:
    linear = [LinearRegression(featuresCol="features", labelCol=label, regParam=r, elasticNetParam=e)
              for r, e in ((0.0, 0.0), (0.01, 0.0), (1.0, 1.0))]
    return linear + [GBTRegressor(featuresCol="features", labelCol=label, maxIter=200, maxDepth=d, stepSize=0.1, subsamplingRate=0.7,
                                  minInstancesPerNode=5, validationIndicatorCol="__is_val", validationTol=0.001, seed=7) for d in (3, 5)]


def class_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", vector_to_array("probability").getItem(1))


def log_loss(df: DataFrame, label: str, prob: str = "probability") -> float:
    p = F.least(F.greatest(F.col(prob), F.lit(EPS)), F.lit(1 - EPS))
    loss = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return df.agg(F.avg(loss)).first()[0]


def rmse(df: DataFrame, label: str, pred: str = "prediction") -> float:
    return df.agg(F.sqrt(F.avg((F.col(label) - F.col(pred)) ** 2))).first()[0]


def train_best(
    data: DataFrame,
    label: str,
    task: str,
    exclude: Sequence[str],
) -> tuple[PipelineModel, dict]:
    """Fit transforms on train, fit every candidate, keep the best on validation.

    ``task`` is 'classification' (objective: log loss) or 'regression'
    (objective: root mean squared error).  Returns the whole pipeline
    (transforms and chosen model) and the validation score of each candidate.
    """
    data, stages = prepare(data, exclude)
    data = data.withColumn(label, F.col(label).cast("double"))
    train = data.where(F.col("split") == "train")
    transforms = fit_transforms(train, stages)
    fit_rows = transforms.transform(data.where(F.col("split").isin("train", "validation"))).withColumn(
        "__is_val", F.col("split") == "validation"
    )
    val_rows = fit_rows.where("__is_val")
    train_only = fit_rows.where(~F.col("__is_val"))
    candidates = _classifiers(label) if task == "classification" else _regressors(label)
    scores, best = {}, None
    for i, est in enumerate(candidates):
        uses_val = est.hasParam("validationIndicatorCol") and est.isDefined("validationIndicatorCol")
        model = est.fit(fit_rows if uses_val else train_only)
        pred = model.transform(val_rows)
        if task == "classification":
            value = log_loss(class_probability(pred), label)
        else:
            value = rmse(pred, label)
        scores[f"{type(est).__name__}_{i}"] = value
        if best is None or value < best[0]:
            best = (value, model)
    pipeline = PipelineModel(stages=list(transforms.stages) + [best[1]])
    return pipeline, scores


def score(model: PipelineModel, df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Apply a saved training pipeline to rows with the training columns."""
    numeric, categorical, times = feature_columns(df.schema, exclude)
    prepared, _ = with_time_features(df, times)
    return model.transform(prepared)


# ---------------------------------------------------------------------------
# Exact metrics


def running_totals(
    df: DataFrame, order: Sequence, sums: Sequence[str], materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``cum_<c>`` for each column of ``sums``: its running total in ``order``.

    Rows are range-partitioned by the order and written once; each
    partition's running total is then offset by the totals of all earlier
    partitions, so no single task holds every row.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    per_part = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sums])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "_part")
    out = out.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(inside) for c in sums})
    return out.drop("_part", *[f"_o_{c}" for c in sums])


def threshold_table(scored: DataFrame, label: str, prob: str, materialize) -> DataFrame:
    """One row per distinct probability, descending, with true/false positives at and above it."""
    groups = scored.groupBy(F.col(prob).alias("p")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    return running_totals(groups, [F.col("p").desc()], ["pos", "neg"], materialize)


def classification_metrics(scored: DataFrame, label: str, prob: str, materialize) -> DataFrame:
    """n, positives, log loss (clipped), ROC AUC (ties half) and average precision."""
    p = F.least(F.greatest(F.col(prob), F.lit(EPS)), F.lit(1 - EPS))
    loss = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    base = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.avg(loss).alias("log_loss"),
    ).first()
    n, pos_total = int(base["n"]), int(base["positives"] or 0)
    neg_total = n - pos_total
    t = threshold_table(scored, label, prob, materialize)
    # each positive beats the negatives scored strictly lower and half of those tied with it
    roc_part = F.col("pos") * ((F.lit(neg_total) - F.col("cum_neg")) + F.col("neg") / 2.0)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    ap_part = (F.col("pos") / F.lit(float(pos_total) if pos_total else float("nan"))) * precision
    denom = float(pos_total) * float(neg_total)
    curves = t.agg(
        (F.sum(roc_part) / F.lit(denom if denom else float("nan"))).alias("auc_roc"),
        F.sum(ap_part).alias("auc_pr"),
    )
    return curves.select(
        F.lit(n).cast("long").alias("n"),
        F.lit(pos_total).cast("long").alias("positives"),
        F.lit(base["log_loss"]).cast("double").alias("log_loss"),
        "auc_roc",
        "auc_pr",
    )


def precision_recall_targets(
    scored: DataFrame, label: str, prob: str, materialize, recall_value: float = 0.5, precision_value: float = 0.5
) -> DataFrame:
    """Best precision with recall >= recall_value and best recall with precision >= precision_value.

    Thresholds are the distinct probabilities; rows at or above a threshold
    are predicted positive.
    """
    pos_total = scored.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0))).first()[0] or 0
    t = threshold_table(scored, label, prob, materialize)
    recall = F.col("cum_pos") / F.lit(float(pos_total) if pos_total else float("nan"))
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return t.agg(
        F.max(F.when(recall >= recall_value, precision)).alias("precision_at_recall"),
        F.coalesce(F.max(F.when(precision >= precision_value, recall)), F.lit(0.0)).alias("recall_at_precision"),
    )


def regression_metrics(scored: DataFrame, label: str, pred: str = "prediction") -> DataFrame:
    """n, RMSE, MAE and R squared against the mean of the label over these rows."""
    mean = scored.agg(F.avg(label)).first()[0]
    err = F.col(label) - F.col(pred)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.sum((F.col(label) - F.lit(mean)) ** 2).alias("_sst"),
    )
    return stats.select("n", "rmse", "mae", (1 - F.col("_sse") / F.col("_sst")).alias("r2"))

"""Tabular training jobs over charger sessions: fault classifier and energy regressor."""

from __future__ import annotations

import logging
import time
import zlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators import profile, search
from voltline.operators import training as tr
from voltline.plans.common import materialize
from voltline.session import child_paths, path_exists, shared_dir, use_utc
from voltline.sources.catalog import register_dataset as register
from voltline.sources.tables import table_path

_log = logging.getLogger(__name__)

DATASET_NAME = "charger_sessions"
FAULT_MODEL_NAME = "iso_fault_classifier"
ENERGY_MODEL_NAME = "energy_kwh_regressor"
SEARCH_MODEL_NAME = "iso_fault_search"
#: What a model search may spend, in trainings on all rows of the train split.
SEARCH_BUDGET = 8
KEY, FAULT_LABEL, ENERGY_LABEL = "row_id", "iso_fault", "energy_kwh"
NOT_INPUTS = (KEY, FAULT_LABEL, ENERGY_LABEL, "split")


def _versions(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of all models of that name that were trained on this data folder."""
    return f"{shared_dir(spark)}/models/{name}/{zlib.crc32(data_dir.encode()):08x}"


def save_model(spark: SparkSession, name: str, data_dir: str, model: PipelineModel) -> PipelineModel:
    """Save a new version of a named model and read it back; earlier versions stay."""
    path = f"{_versions(spark, name, data_dir)}/{time.time_ns():020d}"
    model.write().save(path)
    return PipelineModel.load(path)


def saved_model(spark: SparkSession, name: str, data_dir: str) -> PipelineModel | None:
    """The latest model of that name trained on this data folder, or None."""
    complete = [p for p in sorted(child_paths(spark, _versions(spark, name, data_dir))) if path_exists(spark, f"{p}/metadata/_SUCCESS")]
    return PipelineModel.load(complete[-1]) if complete else None


def register_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the charger sessions as a named catalog table and read it back by name."""
    use_utc(spark)
    return register(spark, DATASET_NAME, table_path(data_dir, "training_rows"))


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions (full repeats count once) read through the catalog entry."""
    return register_dataset(spark, data_dir).dropDuplicates([KEY])


def split_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct session's part: train 0.8, validation 0.1, test 0.1, from its row_id."""
    return tr.split_by_key(_sessions(spark, data_dir).select(KEY), KEY)


def apply_column_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session's inputs after the per-type treatment fitted on the train split."""
    data = tr.split_by_key(_sessions(spark, data_dir), KEY)
    data, stages = tr.prepare(data, NOT_INPUTS)
    model = tr.fit_transforms(data.where(F.col("split") == "train"), stages)
    out = model.transform(data)
    from pyspark.ml.functions import vector_to_array

    return out.select(KEY, "split", vector_to_array("features").alias("features"))


def _train(spark: SparkSession, data_dir: str, label: str, task: str, name: str) -> DataFrame:
    data = materialize(spark, tr.split_by_key(_sessions(spark, data_dir), KEY), "training-split")
    pipeline, scores = tr.train_best(data, label, task, NOT_INPUTS)
    _log.info("validation objective per candidate for %s: %s", name, scores)
    model = save_model(spark, name, data_dir, pipeline)
    scored = tr.score(model, data.where(F.col("split") == "test"), NOT_INPUTS)
    if task == "classification":
        out = tr.class_probability(scored).select(KEY, F.col(label).cast("int").alias(label), "probability")
    else:
        out = scored.select(KEY, F.col(label).cast("double").alias(label), F.col("prediction").cast("double"))
    return materialize(spark, out, f"{name}-test-scores")


def fault_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the iso_fault classifier (validation log loss), save it, score the test split."""
    return _train(spark, data_dir, FAULT_LABEL, "classification", FAULT_MODEL_NAME)


def energy_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the energy_kwh regressor (validation RMSE), save it, score the test split."""
    return _train(spark, data_dir, ENERGY_LABEL, "regression", ENERGY_MODEL_NAME)


def _stage(spark: SparkSession):
    return lambda df: materialize(spark, df, "metric-ranges")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split log loss, ROC AUC and average precision of the fault classifier."""
    scored = fault_training_job(spark, data_dir)
    return tr.classification_metrics(scored, FAULT_LABEL, "probability", _stage(spark))


def precision_recall_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best precision at recall 0.5 and best recall at precision 0.5 on the test split."""
    scored = fault_training_job(spark, data_dir)
    return tr.precision_recall_targets(scored, FAULT_LABEL, "probability", _stage(spark))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split RMSE, MAE and R squared of the energy regressor."""
    scored = energy_training_job(spark, data_dir)
    return tr.regression_metrics(scored, ENERGY_LABEL)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved fault classifier by name and score every distinct session."""
    model = saved_model(spark, FAULT_MODEL_NAME, data_dir)
    if model is None:
        fault_training_job(spark, data_dir)
        model = saved_model(spark, FAULT_MODEL_NAME, data_dir)
    rows = _sessions(spark, data_dir)
    return tr.class_probability(tr.score(model, rows, NOT_INPUTS)).select(KEY, "probability")


def model_search_job(spark: SparkSession, data_dir: str, budget: float = SEARCH_BUDGET) -> DataFrame:
    """Search for the best iso_fault classifier within a budget, save it and report every fit.

    ``budget`` counts trainings on the whole train split; a fit on a part of
    it costs that part.  The model with the lowest validation log loss among
    those trained on the whole split is ``chosen``.
    """
    data, stages = tr.prepare(tr.split_by_key(_sessions(spark, data_dir), KEY), NOT_INPUTS)
    transforms = tr.fit_transforms(data.where(F.col("split") == "train"), stages)
    rows = materialize(spark, transforms.transform(data).select(KEY, "split", FAULT_LABEL, "features"), "search-rows")
    part = lambda name: rows.where(F.col("split") == name)
    model, fits = search.halving_search(part("train"), part("validation"), FAULT_LABEL, KEY, budget)
    save_model(spark, SEARCH_MODEL_NAME, data_dir, PipelineModel(stages=[*transforms.stages, model]))
    report = [(i, f.candidate, f.train_rows, f.loss, f.chosen) for i, f in enumerate(fits, 1)]
    return spark.createDataFrame(report, "fit_no int, candidate string, train_rows bigint, validation_log_loss double, chosen boolean")


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every training input and choose its treatment from its values.

    The treated inputs, fitted on the train split, are named
    ``treated_sessions`` in the session: ``row_id``, ``split`` and ``features``.
    """
    data = tr.split_by_key(_sessions(spark, data_dir), KEY)
    report = materialize(spark, profile.column_profile(data, [c for c in data.columns if c not in NOT_INPUTS]), "column-profile")
    treated, stages = profile.treat(data, {r["column"]: r["treatment"] for r in report.collect()})
    model = tr.fit_transforms(treated.where(F.col("split") == "train"), stages)
    materialize(spark, model.transform(treated).select(KEY, "split", "features"), "treated").createOrReplaceTempView("treated_sessions")
    return report

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltline.operators import search
from voltline.operators import training as tr
from voltline.plans import training as plans
from voltline.plans.common import materialize


def _brute_metrics(y, p):
    y, p = np.asarray(y), np.asarray(p)
    pos, neg = p[y == 1], p[y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    auc = wins / (len(pos) * len(neg))
    ap = 0.0
    for t in sorted(set(p), reverse=True):
        sel = p >= t
        tp = (y[sel] == 1).sum()
        step = ((y == 1) & (p == t)).sum() / len(pos)
        ap += step * tp / sel.sum()
    pc = np.clip(p, 1e-15, 1 - 1e-15)
    ll = float(np.mean(np.where(y == 1, -np.log(pc), -np.log(1 - pc))))
    prec_at_rec, rec_at_prec = None, 0.0
    for t in sorted(set(p)):
        sel = p >= t
        tp = (y[sel] == 1).sum()
        prec, rec = tp / sel.sum(), tp / len(pos)
        if rec >= 0.5:
            prec_at_rec = prec if prec_at_rec is None else max(prec_at_rec, prec)
        if prec >= 0.5:
            rec_at_prec = max(rec_at_prec, rec)
    return auc, ap, ll, prec_at_rec, rec_at_prec


def test_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    p = np.round(np.clip(rng.normal(0.3 + 0.4 * y, 0.25), 0, 1), 2)  # rounded, so many ties and exact 0/1
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "iso_fault int, probability double")
    stage = lambda d: materialize(spark, d, "test-ranges")
    m = tr.classification_metrics(df, "iso_fault", "probability", stage).first()
    t = tr.precision_recall_targets(df, "iso_fault", "probability", stage).first()
    auc, ap, ll, par, rap = _brute_metrics(y, p)
    assert m["n"] == 300 and m["positives"] == int(y.sum())
    assert math.isclose(m["auc_roc"], auc, rel_tol=1e-12)
    assert math.isclose(m["auc_pr"], ap, rel_tol=1e-12)
    assert math.isclose(m["log_loss"], ll, rel_tol=1e-12)
    assert math.isclose(t["precision_at_recall"], par, rel_tol=1e-12)
    assert math.isclose(t["recall_at_precision"], rap, rel_tol=1e-12)


def test_regression_metrics(spark):
    y = np.array([1.0, 2.0, 4.0, 8.0])
    f = np.array([1.5, 2.0, 3.0, 9.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, f)], "energy_kwh double, prediction double")
    m = tr.regression_metrics(df, "energy_kwh").first()
    assert math.isclose(m["rmse"], float(np.sqrt(np.mean((y - f) ** 2))))
    assert math.isclose(m["mae"], float(np.mean(np.abs(y - f))))
    assert math.isclose(m["r2"], float(1 - np.sum((y - f) ** 2) / np.sum((y - y.mean()) ** 2)))


def test_split_is_repeatable_disjoint_and_near_fractions(spark, data_root):
    d = f"{data_root}/sf0.1"
    a = plans.split_fractions(spark, d)
    b = plans.split_fractions(spark, d).repartition(7)
    ra = {r["row_id"]: r["split"] for r in a.collect()}
    rb = {r["row_id"]: r["split"] for r in b.collect()}
    assert ra == rb
    n = len(ra)
    distinct = spark.read.parquet(f"{d}/training_rows.parquet").select("row_id").distinct().count()
    assert n == distinct
    for name, frac in tr.SPLITS:
        share = sum(1 for v in ra.values() if v == name) / n
        assert abs(share - frac) <= 0.01 + 3 * math.sqrt(frac * (1 - frac) / n), (name, share)


def test_registered_dataset_reads_back(spark, small_dir):
    first = plans.register_dataset(spark, small_dir)
    again = plans.register_dataset(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/training_rows.parquet")
    assert first.schema == raw.schema == again.schema
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_fault_model_saves_and_reloads(spark, data_root):
    d = f"{data_root}/sf0.1"
    test_scores = plans.fault_training_job(spark, d)
    reloaded = plans.score_saved_model(spark, d)
    joined = test_scores.join(reloaded.withColumnRenamed("probability", "again"), "row_id")
    diff = joined.agg(F.max(F.abs(F.col("probability") - F.col("again")))).first()[0]
    assert joined.count() == test_scores.count() and diff < 1e-12
    y = np.array([r["iso_fault"] for r in test_scores.collect()])
    share = plans.tr.split_by_key(plans._sessions(spark, d), "row_id").where("split = 'train'").agg(F.avg("iso_fault")).first()[0]
    base = float(np.mean(np.where(y == 1, -math.log(share), -math.log(1 - share))))
    got = tr.log_loss(test_scores, "iso_fault")
    assert got <= 0.9 * base


def test_models_beat_the_constant_baseline_on_few_rows(spark, mid_dir):
    data = tr.split_by_key(plans._sessions(spark, mid_dir), "row_id").where("split = 'train'")
    share, mean = data.agg(F.avg("iso_fault"), F.avg("energy_kwh")).first()
    faults = plans.fault_training_job(spark, mid_dir)
    assert tr.log_loss(faults, "iso_fault") <= 0.9 * tr.log_loss(faults.withColumn("probability", F.lit(share)), "iso_fault")
    energy = plans.energy_training_job(spark, mid_dir)
    assert tr.rmse(energy, "energy_kwh") <= 0.8 * tr.rmse(energy.withColumn("prediction", F.lit(mean)), "energy_kwh")


def test_search_keeps_its_budget_and_chooses_the_best_full_training(spark, small_dir):
    for budget in (1, 2.5, 6):
        fits = plans.model_search_job(spark, small_dir, budget).orderBy("fit_no").collect()
        split = plans.split_fractions(spark, small_dir)
        rows = split.where("split = 'train'").count()
        assert [r["fit_no"] for r in fits] == list(range(1, len(fits) + 1))
        assert sum(r["train_rows"] for r in fits) <= budget * rows
        full = [r for r in fits if r["train_rows"] == rows]
        (chosen,) = [r for r in fits if r["chosen"]]
        assert chosen in full and chosen["validation_log_loss"] == min(r["validation_log_loss"] for r in full)
        if budget > 1:
            assert len({r["candidate"] for r in fits}) > budget


def test_rungs_spend_at_most_the_budget():
    for budget in (1, 1.5, 2, 3, 8, 50):
        for most in (2, 3, 5):
            plan = search.rungs(budget, most)
            assert plan[-1][0] >= 1 and plan[-1][1] == 1
            assert sum(n * share for n, share in plan) <= budget + 1e-9
    with pytest.raises(ValueError):
        search.rungs(0.5, 3)

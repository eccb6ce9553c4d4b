import math
import random
from datetime import datetime, timedelta

from voltline.operators import profile
from voltline.operators import training as tr
from voltline.plans import training as plans


def check(rows, columns, found):
    """Counts exact or within 5 %, quantiles within one hundredth of the rows."""
    for i, name in enumerate(columns):
        r = found[name]
        values = [v[i] for v in rows if v[i] is not None and not (isinstance(v[i], float) and math.isnan(v[i]))]
        assert r["n_nulls"] == len(rows) - len(values)
        assert abs(r["n_distinct"] - len(set(values))) <= 0.05 * len(set(values))
        assert (r["treatment"] == "none") == (len(set(values)) <= 1)
        if not values or isinstance(values[0], (str, bool, datetime)):
            assert r["p05"] is r["p50"] is r["p95"] is None
            continue
        for q, c in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert sum(v < r[c] for v in values) <= (q + 0.01) * len(values)
            assert sum(v <= r[c] for v in values) >= (q - 0.01) * len(values)


def test_profile_of_training_rows(spark, mid_dir):
    data = plans._sessions(spark, mid_dir)
    columns = [c for c in data.columns if c not in plans.NOT_INPUTS]
    found = {r["column"]: r for r in plans.column_profile_job(spark, mid_dir).collect()}
    assert sorted(found) == sorted(columns)
    check([tuple(r) for r in data.select(*columns).collect()], columns, found)
    assert spark.table("treated_sessions").count() == data.count()


def test_treatment_follows_from_values(spark):
    draw = random.Random(3)
    rows = [
        (i, 5.0, None, draw.choice([10, 20, 30]), math.exp(draw.gauss(0, 2)), draw.gauss(0, 1) if i % 9 else float("nan"),
         draw.choice("xyz"), datetime(2026, 1, 1) + timedelta(hours=i), i % 2 == 0)
        for i in range(2000)
    ]
    df = spark.createDataFrame(rows, "key long, same double, none double, code int, tail double, plain double, `text a.b` string, at timestamp, flag boolean")
    found = {r["column"]: r for r in profile.column_profile(df, df.columns[1:]).collect()}
    check([r[1:] for r in rows], df.columns[1:], found)
    treatments = {c: r["treatment"] for c, r in found.items()}
    assert treatments == {
        "same": "none", "none": "none", "code": "category", "tail": "log", "plain": "number", "text a.b": "category", "at": "time", "flag": "category",
    }
    renamed = {r["column"]: r["treatment"] for r in profile.column_profile(df.toDF(*[f"c{i}" for i in range(9)]), [f"c{i}" for i in range(1, 9)]).collect()}
    assert list(renamed.values()) == list(treatments.values())
    treatments.pop("text a.b")
    treated, stages = profile.treat(df, treatments)
    features = tr.fit_transforms(treated, stages).transform(treated)
    assert features.count() == 2000 and features.first()["features"].size == 4 + tr.CATEGORY_SLOTS  # two numbers, two of the time

    empty = {r["column"]: r["treatment"] for r in profile.column_profile(df.where("false"), ["plain", "at"]).collect()}
    assert empty == {"plain": "none", "at": "none"}

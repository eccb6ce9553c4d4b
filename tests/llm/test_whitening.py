import numpy as np
import pytest
from pyspark.sql import functions as F

from voltline.llm import queries, whitening
from voltline.sources.tables import read_table


def table(spark, vectors, kind="double"):
    return spark.createDataFrame(list(enumerate(vectors)), f"id long, v array<{kind}>")


def test_components_of_nearly_dependent_dimensions(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=(300, 6))
    a[:, 3] = 2 * a[:, 0] - a[:, 1]  # depends on others
    a[:, 4] = a[:, 2] + 1e-6 * a[:, 4]  # nearly does
    a[:, 5] = 7
    rows = table(spark, a.tolist())
    fitted = whitening.fit(rows, "v")
    values, vectors = np.linalg.eigh(np.cov(a.T, bias=True))
    assert fitted.n == 300 and len(fitted.eigenvalues) == 4
    assert fitted.eigenvalues[:3] == pytest.approx(values[::-1][:3], rel=1e-10)
    assert np.abs((fitted.components[:, :3] * vectors[:, ::-1][:, :3]).sum(0)) == pytest.approx(1, abs=1e-10)
    assert whitening.identity_error(rows, "v", fitted) < 1e-6
    found = np.array([r[0] for r in rows.orderBy("id").select(fitted.column("v")).collect()])
    assert np.cov(found.T, bias=True) == pytest.approx(np.eye(4), abs=1e-6)


def test_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = table(spark, [[1.0, 2.0], None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0], [3.0, 4.0], [1.0, 2.0]])
    assert [r["id"] for r in whitening.usable(rows, "v").orderBy("id").collect()] == [0, 7, 8]
    assert whitening.usable(rows.where("id = 1"), "v").count() == 0


def test_equal_vectors_and_empty_tables_have_no_component(spark):
    rows = table(spark, [[1, 2]] * 3, "long")
    for part in (rows, rows.where("false")):
        fitted = whitening.fit(part, "v", 32)
        assert len(fitted.eigenvalues) == 0 and whitening.identity_error(part, "v", fitted) == 0
        assert part.select(F.explode(fitted.column("v"))).count() == 0


def test_embedding_components(spark, odd_dir):
    found = queries.whitened_components(spark, odd_dir).toPandas()
    given = [(r["vec_id"], r["embedding"]) for r in read_table(spark, odd_dir, "embeddings").collect()]
    given = [(i, v) for i, v in given if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in given])).astype(np.int64) + 1_000_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 32 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    deviation = dict(zip([i for i, _ in given], ((n * x - x.sum(0)) ** 2).sum(1).tolist()))
    assert found["deviation"].tolist() == [deviation[i] for i in found["vec_id"]]
    assert found.groupby("component")["explained"].first().to_numpy() == pytest.approx(values[:32] / values.sum(), rel=1e-9)
    wide = found.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in given]].to_numpy()
    expected = (x - x.mean(0)) @ vectors[:, :32] / np.sqrt(values[:32])
    assert np.abs(wide) == pytest.approx(np.abs(expected), abs=1e-6)

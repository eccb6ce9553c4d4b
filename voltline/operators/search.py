"""Search for the best classifier within a training budget, by successive halving.

Many settings start on a small share of the training rows.  After every rung
only the better ones go on, with a multiple of the rows, until the last few
are trained on all of them.  Every rung may spend an equal part of the budget,
which counts trained rows: fitting on all rows once costs 1.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.operators.training import class_probability, log_loss

#: A rung keeps about one setting in so many, and gives it so many times the rows.
GROWTH = 3


@dataclass(frozen=True)
class Candidate:
    name: str
    estimator: Estimator


@dataclass(frozen=True)
class Fit:
    candidate: str
    train_rows: int
    loss: float
    chosen: bool


def random_classifiers(count: int, label: str, seed: int = 11) -> list[Candidate]:
    """``count`` settings, logistic regressions and forests in turn, with values drawn over their usual ranges."""
    draw, found = random.Random(seed), []
    for i in range(count):
        if i % 2:
            penalty, mix = 10 ** draw.uniform(-4, 0), draw.choice([0.0, 0.5, 1.0])
            estimator = LogisticRegression(featuresCol="features", labelCol=label, regParam=penalty, elasticNetParam=mix, maxIter=50)
            name = f"logistic regression {i}: penalty {penalty:.2g}, L1 share {mix}"
        else:
            depth, leaf, share = draw.randint(3, 10), draw.choice([1, 5, 20, 50]), draw.choice(["sqrt", "onethird", "all"])
            estimator = RandomForestClassifier(
                featuresCol="features", labelCol=label, numTrees=40, maxDepth=depth, minInstancesPerNode=leaf, featureSubsetStrategy=share, seed=seed
            )
            name = f"forest {i}: depth {depth}, leaves of {leaf}, features {share}"
        found.append(Candidate(name, estimator))
    return found


def rungs(budget: float, most: int) -> list[tuple[int, float]]:
    """``(settings, share of the rows)`` of up to ``most`` rungs, the smallest share first."""
    if budget < 1:
        raise ValueError("the budget must allow one training on all rows")
    full = max(1, int(budget / most))
    early = [(int((budget - full) / (most - 1) * GROWTH**k), GROWTH**-k) for k in range(most - 1, 0, -1)]
    return [rung for rung in early if rung[0] > full] + [(full, 1.0)]


def halving_search(
    train: DataFrame,
    validation: DataFrame,
    label: str,
    key: str,
    budget: float,
    most_rungs: int = 3,
    candidates: Callable[[int, str], list[Candidate]] = random_classifiers,
    parallel: int = 4,
) -> tuple[Model, list[Fit]]:
    """The model with the lowest validation loss among those trained on all rows, and every fit in order, one of them ``chosen``.

    ``train`` and ``validation`` hold ``features`` and the 0/1 ``label``.
    A rung's rows are chosen by a hash of ``key``, so each rung contains the
    one before.  ``train_rows`` over all fits add up to at most ``budget``
    times the rows of ``train``.
    """
    # Names both classes, as the rows of a small rung may hold only one.
    classes = {"ml_attr": {"type": "nominal", "name": label, "vals": ["0", "1"]}}
    train = train.withColumn(label, F.col(label).cast("double").alias(label, metadata=classes))
    train = train.withColumn("_draw", F.xxhash64(key) / F.lit(2.0**64) + 0.5)
    total = train.count()
    plan, fits, left = rungs(budget, most_rungs), [], budget * total
    going = candidates(plan[0][0], label)
    for i, (wanted, share) in enumerate(plan):
        part = (train if share == 1 else train.where(F.col("_draw") < share)).drop("_draw")
        rows = part.count()
        if not rows:
            continue
        # A hash gives a rung a few rows more or less than its share; the later rungs keep what they need.
        later = total * sum(count * share for count, share in plan[i + 1 :])
        going = going[: min(wanted, int((left - later) / rows + 1e-9))]
        left -= len(going) * rows

        def fit(candidate: Candidate) -> tuple[float, Model]:
            model = candidate.estimator.fit(part)
            return log_loss(class_probability(model.transform(validation)), label), model

        with ThreadPoolExecutor(parallel) as pool:
            found = list(pool.map(fit, going))
        order = sorted(range(len(going)), key=lambda j: found[j][0])
        fits += [Fit(c.name, rows, loss, share == 1 and j == order[0]) for j, (c, (loss, _)) in enumerate(zip(going, found))]
        going = [going[j] for j in order]
    return found[order[0]][1], fits

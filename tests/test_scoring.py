"""Support-vector margins against a sum over single vectors."""

import math

import numpy as np

from voltline.operators.scoring import rbf_margin


def test_margin_over_several_blocks_of_rows_and_vectors():
    draw = np.random.default_rng(5)
    x, sv, coef = draw.normal(size=(600, 3)), draw.normal(size=(1100, 3)), draw.normal(size=1100)
    got = rbf_margin(x, {"sv": sv, "coef": coef, "gamma": 0.4, "intercept": 1.5})
    for i in (0, 511, 512, 599):
        want = 1.5 + math.fsum(c * math.exp(-0.4 * math.dist(x[i], v) ** 2) for c, v in zip(coef, sv))
        assert math.isclose(got[i], want, rel_tol=1e-9, abs_tol=1e-9)

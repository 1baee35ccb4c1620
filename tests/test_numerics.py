"""Grouped OLS against numpy, tail probabilities, and the state-space kernels."""

import math

import numpy as np
import pandas as pd
import pytest

from tifo.functions.distributions import f_upper_p, normal_quantile, t_two_sided_p
from tifo.functions.hashing import portable_hash_py
from tifo.operators.ols import ols_fit


def test_tail_probabilities_worked_case():
    # x = 1..5, y = 2, 4, 5, 4, 5: slope 0.6 with t = 2.121320 on 3 df, F = 4.5 on (1, 3).
    assert t_two_sided_p(2.121320, 3)[0] == pytest.approx(0.124027, abs=1e-6)
    assert t_two_sided_p(2.2 / 0.938083, 3)[0] == pytest.approx(0.100743, abs=1e-6)
    assert f_upper_p(4.5, 1, 3)[0] == pytest.approx(0.124027, abs=1e-6)
    assert normal_quantile(0.975) == pytest.approx(1.959964, abs=1e-6)


def test_portable_hash_values():
    assert portable_hash_py(0, 1) == 2177472128
    assert portable_hash_py(1, 1) == 3502069533


def test_ols_worked_case(spark):
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])],
                               "g int, x double, y double")
    fit = ols_fit(df, "y", ["x"], ["g"]).first()
    assert fit["status"] == "ok"
    assert fit["estimate"] == pytest.approx([2.2, 0.6])
    assert fit["std_error"] == pytest.approx([0.938083, 0.282843], abs=1e-6)
    assert fit["p_value"] == pytest.approx([0.100743, 0.124027], abs=1e-6)
    assert fit["r2"] == pytest.approx(0.6)
    assert fit["f_stat"] == pytest.approx(4.5)


def test_grouped_ols_equals_numpy_per_group(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in ((1, 400), (2, 60), (3, 11)):
        x = rng.normal(size=(n, 3)) * [10, 100, 1] + [50, 1000, 0]
        y = 5 + x @ [2.0, -0.3, 7.0] + rng.normal(scale=3, size=n)
        rows += [(g, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    rows.append((4, 1.0, 2.0, 3.0, 4.0))  # a group too small to fit
    pdf = pd.DataFrame(rows, columns=["g", "a", "b", "c", "y"])
    df = spark.createDataFrame(pdf).repartition(5)
    fits = {r["g"]: r for r in ols_fit(df, "y", ["a", "b", "c"], ["g"]).collect()}
    assert fits[4]["status"] == "too_few_rows"
    for g in (1, 2, 3):
        part = pdf[pdf.g == g]
        X = np.column_stack([np.ones(len(part)), part[["a", "b", "c"]].to_numpy()])
        beta, *_ = np.linalg.lstsq(X, part.y.to_numpy(), rcond=None)
        resid = part.y.to_numpy() - X @ beta
        dof = len(part) - 4
        se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid) / dof)
        assert fits[g]["estimate"] == pytest.approx(beta.tolist(), rel=1e-7, abs=1e-7)
        assert fits[g]["std_error"] == pytest.approx(se.tolist(), rel=1e-6)
        r2 = 1 - resid @ resid / np.sum((part.y - part.y.mean()) ** 2)
        assert fits[g]["r2"] == pytest.approx(r2, rel=1e-9)


def test_singular_design_is_reported(spark):
    rows = [(1, float(i), 2.0 * i, float(i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    fit = ols_fit(df, "y", ["a", "b"], ["g"]).first()
    assert fit["status"] == "singular" and fit["estimate"] is None

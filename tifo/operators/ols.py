"""Ordinary least squares for many groups at once.

Each group's fit needs only its count, means and the population covariances of
the response and regressors. Those come from one ``groupBy(by).agg`` of
``avg`` and ``covar_pop``: numerically stable co-moment updates that Spark
merges map-side, so a group of any size (even one holding a third of the rows)
never meets in one task. The solve then runs once per group in ``mapInPandas``
over a table with one row per group, on the scaled (correlation) form of the
normal equations, which keeps wide designs well conditioned.

The fit table has one row per group with arrays aligned to
``terms = ["intercept", *xs]``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.distributions import f_upper_p, t_two_sided_p
from ..session import ship_package

_COND_LIMIT = 1e12


def _cov_name(i: int, j: int) -> str:
    return f"_c{i}_{j}"


def moment_names(n: int) -> list[str]:
    """Names of the moments of ``n`` variables, in the order of their aggregates."""
    each = [f"_{kind}{i}" for i in range(n) for kind in ("m", "lo", "hi")]
    return ["_n", *each, *[_cov_name(i, j) for i in range(n) for j in range(i, n)]]


def ols_moments(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str], running: str | None = None) -> DataFrame:
    """One row per group: n, means, min and max of each variable, and the
    population covariances of every pair of (xs..., y).

    With ``running``, a column that orders the rows of a group, there is one row for
    each of its values, from the rows up to it: the moments of all fits that end
    there, in one pass."""
    names = list(xs) + [y]
    clean = df.where(F.lit(True) if not names else
                     F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in names)))
    clean = clean.select(*by, *([F.col(running).alias("_upto")] if running else []), *[F.col(c).cast("double").alias(c) for c in names])
    aggs: list[Column] = [F.count(F.lit(1))]
    for c in names:
        aggs += [F.avg(c), F.min(c), F.max(c)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(names[i], names[j]))
    if running:
        upto = Window.partitionBy(*by).orderBy("_upto")
        aggs = [a.over(upto) for a in aggs]
    aggs = [a.alias(name) for a, name in zip(aggs, moment_names(len(names)))]
    return clean.select(*by, F.col("_upto").alias(running), *aggs).distinct() if running else clean.groupBy(*by).agg(*aggs)


def _fit_schema(by_fields: list[T.StructField]) -> T.StructType:
    arr = T.ArrayType(T.DoubleType())
    return T.StructType(by_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
        T.StructField("estimate", arr),
        T.StructField("std_error", arr),
        T.StructField("t_value", arr),
        T.StructField("p_value", arr),
        T.StructField("x_mean", arr),
        T.StructField("x_min", arr),
        T.StructField("x_max", arr),
        T.StructField("y_mean", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("sst", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("adj_r2", T.DoubleType()),
        T.StructField("f_stat", T.DoubleType()),
        T.StructField("f_p_value", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
    ])


def _finite(v):
    return None if v is None or not np.isfinite(v) else float(v)


def solve_moments(row: dict, k: int, min_n: int) -> dict:
    """Solve one group's normal equations from its moments (plain numpy)."""
    n = int(row["_n"])
    means = np.array([row[f"_m{i}"] for i in range(k + 1)], dtype=float)
    cov = np.empty((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = row[_cov_name(i, j)]
    out = {"n": n, "k": k, "x_mean": means[:k].tolist(), "y_mean": float(means[k]),
           "x_min": [float(row[f"_lo{i}"]) for i in range(k)],
           "x_max": [float(row[f"_hi{i}"]) for i in range(k)]}
    if n < min_n or n <= k + 1:
        return {**out, "status": "too_few_rows"}
    sxx, sxy, syy = cov[:k, :k], cov[:k, k], cov[k, k]
    scale = np.sqrt(np.diag(sxx))
    if not np.all(np.isfinite(scale)) or np.any(scale <= 0):
        return {**out, "status": "singular"}
    corr = sxx / np.outer(scale, scale)
    if not np.isfinite(np.linalg.cond(corr)) or np.linalg.cond(corr) > _COND_LIMIT:
        return {**out, "status": "singular"}
    corr_inv = np.linalg.inv(corr)
    sxx_inv = corr_inv / np.outer(scale, scale)
    beta = sxx_inv @ sxy
    intercept = means[k] - beta @ means[:k]
    sst = n * syy
    sse = max(n * (syy - beta @ sxy), 0.0)
    dof = n - k - 1
    sigma2 = sse / dof
    var_beta = sigma2 / n * np.diag(sxx_inv)
    var_icpt = sigma2 * (1.0 / n + means[:k] @ sxx_inv @ means[:k] / n)
    est = np.concatenate([[intercept], beta])
    se = np.sqrt(np.concatenate([[var_icpt], var_beta]))
    with np.errstate(divide="ignore", invalid="ignore"):
        tval = est / se
        r2 = 1.0 - sse / sst if sst > 0 else np.nan
        adj = 1.0 - (1.0 - r2) * (n - 1) / dof
        fstat = (r2 / k) / ((1.0 - r2) / dof) if k > 0 else np.nan
    pval = t_two_sided_p(tval, dof)
    fp = f_upper_p(fstat, k, dof)[0] if k > 0 else np.nan
    return {**out, "status": "ok",
            "estimate": [_finite(v) for v in est], "std_error": [_finite(v) for v in se],
            "t_value": [_finite(v) for v in tval], "p_value": [_finite(v) for v in pval],
            "sse": float(sse), "sst": float(sst), "r2": _finite(r2), "adj_r2": _finite(adj),
            "f_stat": _finite(fstat), "f_p_value": _finite(fp), "sigma": float(np.sqrt(sigma2))}


def ols_fit(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = (),
            min_n: int | None = None) -> DataFrame:
    """Fit ``y ~ 1 + xs`` per group of ``by``; one row per group (see module doc).

    Rows with a null among y and xs are left out. Groups with fewer than
    ``min_n`` rows (default k + 2) or a singular design get a status other
    than ``'ok'`` and null estimates.
    """
    return fit_moments(ols_moments(df, y, xs, list(by)), xs, by, min_n)


def fit_moments(moments: DataFrame, xs: Sequence[str], by: Sequence[str], min_n: int | None = None) -> DataFrame:
    """The fits of ``ols_fit`` from rows of ``ols_moments``."""
    by = list(by)
    xs = list(xs)
    k = len(xs)
    need = (k + 2) if min_n is None else max(min_n, k + 2)
    ship_package(moments.sparkSession)
    by_fields = [moments.schema[c] for c in by]
    schema = _fit_schema(by_fields)
    terms = ["intercept", *xs]

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                res = solve_moments(rec, k, need)
                res.update({c: rec[c] for c in by})
                res["terms"] = terms
                rows.append({f.name: res.get(f.name) for f in schema.fields})
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields], dtype=object)

    return moments.mapInPandas(solve, schema)


def predict_expr(estimate: Column, xs: Sequence[Column | str]) -> Column:
    """``estimate[0] + sum(estimate[i] * x_i)`` as one native expression."""
    out = F.element_at(estimate, 1)
    for i, x in enumerate(xs):
        xc = F.col(x) if isinstance(x, str) else x
        out = out + F.element_at(estimate, i + 2) * xc.cast("double")
    return out


def coefficient_rows(fit: DataFrame, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form of an ``ok`` fit: one row per group and term."""
    zipped = F.arrays_zip("terms", "estimate", "std_error", "t_value", "p_value")
    return (fit.where(F.col("status") == "ok")
            .select(*by, "n", *keep, F.posexplode(zipped).alias("pos", "c"))
            .select(*by, "n", *keep, "pos", F.col("c.terms").alias("term"),
                    F.col("c.estimate").alias("estimate"),
                    F.col("c.std_error").alias("std_error"),
                    F.col("c.t_value").alias("t_value"),
                    F.col("c.p_value").alias("p_value")))


def significance_stars(p: Column) -> Column:
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise(""))

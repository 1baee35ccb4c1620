"""Attendance econometrics per venue: the nine-term OLS and what follows from it.

Plan shape for every job here: scan matches (pruned to the needed columns) ->
latest version per match (partial + final aggregate) -> per-venue moments
(partial + final aggregate) -> a numpy solve per venue over a table with one
row per venue -> broadcast join of that small fit table back to match rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import portable_hash
from ..operators.ols import coefficient_rows, ols_fit, predict_expr, significance_stars
from ..sources.tables import Tables
from .matchdata import (ATTENDANCE_TERMS, attendance_fit_rows, current_matches,
                        terms_present, with_attendance_terms)

BY = ("venue_id",)
SPLIT_SEED = 42
TEST_PERCENT = 20


def attendance_fit(current: DataFrame, by=BY) -> DataFrame:
    """Per-venue fit table of attendance on the nine terms (see ``ols_fit``)."""
    return ols_fit(attendance_fit_rows(current), "attendance", ATTENDANCE_TERMS, by)


def _ok(fit: DataFrame) -> DataFrame:
    # One row per venue: bounded by the venue dimension, so broadcasting it is safe.
    return F.broadcast(fit.where(F.col("status") == "ok"))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_matches(Tables(spark, root).matches)


def coefficients(fit: DataFrame) -> DataFrame:
    slopes_max = F.array_max(F.transform(F.slice("estimate", 2, len(ATTENDANCE_TERMS)), F.abs))
    base = fit.where(F.col("status") == "ok").withColumn("_max_slope", slopes_max)
    rows = coefficient_rows(base, BY, keep=["_max_slope"])
    return rows.select(
        F.col("venue_id").cast("int"), "term", "estimate", "std_error", "t_value", "p_value",
        significance_stars(F.col("p_value")).alias("stars"),
        F.when(F.col("term") == "intercept", F.lit(None).cast("double"))
         .otherwise(F.try_divide(F.abs("estimate"), F.col("_max_slope"))).alias("rel_size"),
        F.col("n").cast("long"))


def ols_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and term: estimate, standard error, t, p and stars of the
    nine-term attendance regression."""
    return coefficients(attendance_fit(_current(spark, root)))


def fit_summary(fit: DataFrame) -> DataFrame:
    k = len(ATTENDANCE_TERMS)
    significant = F.size(F.filter(F.slice("p_value", 2, k), lambda p: p < 0.05))
    return (fit.where(F.col("status") == "ok")
            .select(F.col("venue_id").cast("int"), F.col("n").cast("long"), "r2", "adj_r2",
                    "f_stat", "f_p_value", significant.cast("int").alias("significant")))


def ols_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: R², adjusted R², F, its p-value, n and significant slopes."""
    return fit_summary(attendance_fit(_current(spark, root)))


def predict(current: DataFrame, fit: DataFrame) -> DataFrame:
    """Fitted attendance for every current match of a venue with a fit and no
    null term, whatever its status."""
    rows = with_attendance_terms(current).where(terms_present())
    joined = rows.join(_ok(fit).select(*BY, "estimate"), list(BY))
    pred = predict_expr(F.col("estimate"), ATTENDANCE_TERMS)
    return (joined.withColumn("predicted", pred)
            .withColumn("residual", F.col("attendance").cast("double") - F.col("predicted")))


def ols_predict(spark: SparkSession, root: str) -> DataFrame:
    """Fitted attendance and residual for every current match."""
    current = _current(spark, root)
    return (predict(current, attendance_fit(current))
            .select("match_id", F.col("venue_id").cast("int"), "predicted", "residual"))


def loglog_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: slope of ln(attendance) on ln(price), finished matches only."""
    rows = (_current(spark, root)
            .where((F.col("status") == "FINISHED") & (F.col("attendance") > 0)
                   & (F.col("avg_ticket_price") > 0))
            .select("venue_id", F.ln(F.col("attendance").cast("double")).alias("ly"),
                    F.ln("avg_ticket_price").alias("lp")))
    agg = rows.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.covar_pop("lp", "ly").alias("cxy"),
                                      F.var_pop("lp").alias("vx"))
    return agg.select(F.col("venue_id").cast("int"),
                      F.when((F.col("n") >= 3) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
                       .alias("elasticity"),
                      F.col("n").cast("long"))


def _term_index(term: str) -> int:
    """1-based position of a term in the estimate array (intercept first)."""
    return ATTENDANCE_TERMS.index(term) + 2


def elasticity_table(fit: DataFrame) -> DataFrame:
    b1 = F.element_at("estimate", _term_index("price"))
    b2 = F.element_at("estimate", _term_index("price_sq"))
    mean_price = F.element_at("x_mean", 1)
    out = (fit.where(F.col("status") == "ok")
           .select(F.col("venue_id").cast("int"), mean_price.alias("mean_price"),
                   F.col("y_mean").alias("mean_attendance"),
                   (b1 + 2 * b2 * mean_price).alias("marginal")))
    out = out.withColumn("elasticity", F.try_divide(F.col("marginal") * F.col("mean_price"),
                                                    F.col("mean_attendance")))
    return out.withColumn("verdict", F.when(F.abs("elasticity") < 1, "inelastic").otherwise("elastic"))


def point_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: marginal effect of price at the mean price, point
    elasticity and an inelastic / elastic verdict."""
    return elasticity_table(attendance_fit(_current(spark, root)))


def response_curve(fit: DataFrame, points: int = 100) -> DataFrame:
    k = len(ATTENDANCE_TERMS)
    lo, hi = F.element_at("x_min", 1), F.element_at("x_max", 1)
    others = F.lit(0.0)
    for j in range(3, k + 1):  # terms after price and price² at their means
        others = others + F.element_at("estimate", j + 1) * F.element_at("x_mean", j)
    base = (fit.where(F.col("status") == "ok")
            .select("venue_id", "estimate", lo.alias("lo"), hi.alias("hi"),
                    (F.element_at("estimate", 1) + others).alias("base"),
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")))
    price = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / (points - 1)
    base = base.withColumn("price", price)
    pred = (F.col("base") + F.element_at("estimate", 2) * F.col("price")
            + F.element_at("estimate", 3) * F.col("price") * F.col("price"))
    return base.select(F.col("venue_id").cast("int"), F.col("i").cast("int"), "price",
                       pred.alias("predicted"))


def price_response_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: predicted attendance over 100 prices from the lowest to
    the highest observed, the other terms at their means."""
    return response_curve(attendance_fit(_current(spark, root)))


TREND_VARIABLES = ("avg_ticket_price", "form_points", "away_distance_km")


def trend_lines(spark: SparkSession, root: str, variables=TREND_VARIABLES,
                points: int = 50) -> DataFrame:
    """Per venue and regressor: one-variable least-squares line of attendance
    evaluated on an even grid over the regressor's range."""
    rows = attendance_fit_rows(_current(spark, root))
    stack = ", ".join(f"'{v}', cast(`{v}` as double)" for v in variables)
    long = rows.selectExpr("venue_id", "attendance",
                           f"stack({len(variables)}, {stack}) as (variable, x)")
    agg = long.groupBy("venue_id", "variable").agg(
        F.covar_pop("x", "attendance").alias("cxy"), F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"), F.avg("attendance").alias("my"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    agg = (agg.where(F.col("vx") > 0)
           .withColumn("slope", F.col("cxy") / F.col("vx"))
           .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx")))
    grid = agg.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / (points - 1)
    grid = grid.withColumn("x", x)
    return grid.select(F.col("venue_id").cast("int"), "variable", F.col("i").cast("int"), "x",
                       (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
                       "slope", "intercept")


def tornado(fit: DataFrame) -> DataFrame:
    el = elasticity_table(fit).select("venue_id", "marginal")
    base = fit.where(F.col("status") == "ok").join(el, "venue_id")

    def est(term):
        return F.element_at("estimate", _term_index(term))

    drivers = F.array(
        F.struct(F.lit("importance").alias("driver"), est("importance").alias("effect")),
        F.struct(F.lit("stars_missing").alias("driver"), (-F.abs(est("stars_available"))).alias("effect")),
        F.struct(F.lit("form_plus_5").alias("driver"), F.abs(5 * est("form_points")).alias("effect")),
        F.struct(F.lit("price_plus_10").alias("driver"), F.abs(10 * F.col("marginal")).alias("effect")),
        F.struct(F.lit("distance_plus_450").alias("driver"),
                 F.abs(450 * est("away_distance_km")).alias("effect")),
    )
    ranked = F.array_sort(F.transform(drivers, lambda d: F.struct(
        F.abs(d["effect"]).alias("size"), d["driver"].alias("driver"), d["effect"].alias("effect"))))
    out = base.select("venue_id", F.posexplode(ranked).alias("pos", "d"))
    return out.select(F.col("venue_id").cast("int"), F.col("d.driver").alias("driver"),
                      F.col("d.effect").alias("effect"), (F.col("pos") + 1).cast("int").alias("rank"))


def sensitivity_tornado(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: attendance effect of a plausible change in five drivers,
    ranked from the smallest to the largest."""
    return tornado(attendance_fit(_current(spark, root)))


def metrics_by_venue(scored: DataFrame, by=BY) -> DataFrame:
    """n, MAE, RMSE and R² of ``predicted`` against ``attendance`` per group."""
    rows = scored.where(F.col("attendance").isNotNull())
    res = F.col("attendance") - F.col("predicted")
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(res)).alias("mae"),
        F.avg(res * res).alias("mse"), F.sum(res * res).alias("sse"),
        F.var_pop(F.col("attendance").cast("double")).alias("vy"))
    return agg.select(*by, F.col("n").cast("long"), "mae", F.sqrt("mse").alias("rmse"),
                      (1 - F.try_divide(F.col("sse"), F.col("vy") * F.col("n"))).alias("r2"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: MAE, RMSE and R² of the fitted attendance on its fit rows."""
    current = _current(spark, root)
    scored = predict(current, attendance_fit(current))
    out = metrics_by_venue(scored)
    return out.select(F.col("venue_id").cast("int"), "n", "mae", "rmse", "r2")


def split_column(match_id: str = "match_id", seed: int = SPLIT_SEED,
                 test_percent: int = TEST_PERCENT):
    return F.when(portable_hash(match_id, seed) % 100 < test_percent, "test").otherwise("train")


def overfit_check(spark: SparkSession, root: str, limit: float = 0.10) -> DataFrame:
    """Per venue: R² on train and test of a fit on the train split, the gap
    and an overfit flag above ``limit``."""
    rows = attendance_fit_rows(_current(spark, root)).withColumn("split", split_column())
    fit = ols_fit(rows.where(F.col("split") == "train"), "attendance", ATTENDANCE_TERMS, BY)
    scored = rows.join(_ok(fit).select(*BY, "estimate"), list(BY)).withColumn(
        "predicted", predict_expr(F.col("estimate"), ATTENDANCE_TERMS))
    per = metrics_by_venue(scored, by=[*BY, "split"])
    wide = per.groupBy(*BY).agg(
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("r2_train"),
        F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("r2_test"),
        F.max(F.when(F.col("split") == "test", F.col("n"))).alias("n_test"))
    wide = wide.where(F.col("n_test").isNotNull())
    gap = F.col("r2_train") - F.col("r2_test")
    return wide.select(F.col("venue_id").cast("int"), "r2_train", "r2_test", gap.alias("gap"),
                       (gap > limit).alias("overfit"))


ATTENDANCE_RANGES = (0, 20000, 40000, 60000, 82000)


def error_by_range(spark: SparkSession, root: str, edges=ATTENDANCE_RANGES) -> DataFrame:
    """MAE and count of the fitted attendance per band of actual attendance."""
    current = _current(spark, root)
    scored = predict(current, attendance_fit(current)).where(F.col("attendance").isNotNull())
    lo = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (F.col("attendance") >= a) & (F.col("attendance") < b)
        lo = F.when(cond, F.lit(a)) if lo is None else lo.when(cond, F.lit(a))
    hi_map = F.create_map(*[F.lit(v) for pair in zip(edges[:-1], edges[1:]) for v in pair])
    banded = scored.withColumn("range_low", lo).where(F.col("range_low").isNotNull())
    out = banded.groupBy("range_low").agg(F.count(F.lit(1)).alias("n"),
                                          F.avg(F.abs("residual")).alias("mae"))
    return out.select(F.col("range_low").cast("int"),
                      F.element_at(hi_map, F.col("range_low")).cast("int").alias("range_high"),
                      F.col("n").cast("long"), "mae")


def sample_predictions(spark: SparkSession, root: str, n: int = 10,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """Per venue: a reproducible sample of ``n`` fitted matches (smallest
    portable hash) with their absolute error."""
    from pyspark.sql import Window

    current = _current(spark, root)
    scored = predict(current, attendance_fit(current)).where(F.col("attendance").isNotNull())
    w = Window.partitionBy("venue_id").orderBy(portable_hash("match_id", seed), "match_id")
    # row_number() <= n lets Spark insert a per-partition group limit before
    # the shuffle, so at most n rows per venue and partition move.
    picked = scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return picked.select(F.col("venue_id").cast("int"), "match_id",
                         F.col("attendance").cast("int"), "predicted",
                         F.abs("residual").alias("abs_error"))


#: Target, its condition and its terms of the two fits on star players.
STAR_FITS = {"attendance": ("stars_available", "avg_ticket_price", "importance"),
             "points": ("stars_available", "importance", "form_points")}


def star_impact(current: DataFrame) -> DataFrame:
    """Per venue, target and term: estimate, standard error, t, p and n of the
    regressions of attendance and of points won on available star players."""
    goals = F.col("home_goals") - F.col("away_goals")
    rows = current.where(F.col("status") == "FINISHED").withColumn(
        "points", F.when(goals > 0, 3).when(goals == 0, 1).when(goals < 0, 0))
    parts = []
    for target, terms in STAR_FITS.items():
        fit = ols_fit(rows, target, terms, BY).withColumn("_perfect", (F.col("sst") <= 0) | (F.col("sse") <= 1e-9 * F.col("sst")))
        parts.append(coefficient_rows(fit, BY, keep=["_perfect"]).withColumn("target", F.lit(target)))
    exact = F.col("_perfect")
    return parts[0].unionByName(parts[1]).select(
        F.col("venue_id").cast("int"), "target", "term", "estimate", F.when(exact, 0.0).otherwise(F.col("std_error")).alias("std_error"),
        F.when(~exact, F.col("t_value")).alias("t_value"), F.when(~exact, F.col("p_value")).alias("p_value"), F.col("n").cast("long"))


def star_impact_ols(spark: SparkSession, root: str) -> DataFrame:
    """Per venue, the effect of available star players on attendance and on points
    won, from two three-term regressions."""
    return star_impact(_current(spark, root))


def driver_effects(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Split each fitted match's distance from its venue's mean attendance into the part
    of each driver; ``rows`` are those that ``fit`` was made from."""
    joined = rows.join(_ok(fit).select(*BY, "estimate", "x_mean"), list(BY))
    parts = {term: F.element_at("estimate", _term_index(term)) * (F.col(term) - F.element_at("x_mean", _term_index(term) - 1))
             for term in ATTENDANCE_TERMS}
    parts["price"] = parts["price"] + parts.pop("price_sq")
    parts["unexplained"] = F.col("attendance") - predict_expr(F.col("estimate"), ATTENDANCE_TERMS)
    effects = F.array(*[F.struct((-F.abs(effect)).alias("order"), F.lit(name).alias("driver"), effect.alias("effect")) for name, effect in parts.items()])
    return joined.select("match_id", F.col("venue_id").cast("int"), F.posexplode(F.array_sort(effects)).alias("place", "e")).select(
        "match_id", "venue_id", "e.driver", "e.effect", (F.col("place") + 1).cast("int").alias("rank"))


def attendance_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per fitted match and driver: people added or taken away compared with the
    venue's average match, ranked by size."""
    current = _current(spark, root)
    return driver_effects(attendance_fit_rows(current), attendance_fit(current))

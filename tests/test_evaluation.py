"""Leaderboards, folds, the revenue backtest and the star regressions, against figures worked out apart."""

import threading

import numpy as np
import pytest

from tests.compare import duck
from tests.conftest import tables
from tifo.plans import backtest, econometrics, models

SMALL = models.Boosting(3, 3, 0.1)


def test_backtest_never_sees_later_months(spark):
    import datetime as dt

    rng = np.random.default_rng(3)
    months = [dt.date(2021 + (6 + n) // 12, (6 + n) % 12 + 1, 1) for n in range(36)]
    y = 10 + 0.1 * np.arange(36) + np.sin(np.arange(36) * np.pi / 6) + rng.normal(0, 0.3, 36)
    rows = lambda y: spark.createDataFrame([(1, m, float(v), 0.0) for m, v in zip(months, y)], "venue_id int, month date, y double, continental double")
    made = backtest.backtest(rows(y)).toPandas()
    assert made.groupby("model").size().to_dict() == {"additive": 78, "arimax": 78, "structural": 78}
    t = np.arange(36)
    x = np.column_stack([np.ones(36), t, *[f(2 * np.pi * k * t / 12) for k in (1, 2, 3) for f in (np.sin, np.cos)]])
    for _, r in made[made["model"] == "additive"].iterrows():
        beta = np.linalg.lstsq(x[:r["origin"]], y[:r["origin"]], rcond=None)[0]
        assert r["forecast"] == pytest.approx(x[months.index(r["month"])] @ beta, rel=1e-6)
    changed = y.copy()
    changed[30] += 50
    other = backtest.backtest(rows(changed)).toPandas()
    both = made.merge(other, on=["model", "origin", "month"])
    early = both["origin"] <= 30
    assert np.allclose(both["forecast_x"][early], both["forecast_y"][early]) and not np.allclose(both["forecast_x"][~early], both["forecast_y"][~early])
    scores = backtest.errors(backtest.backtest(rows(y))).toPandas()
    assert scores["weight"].sum() == pytest.approx(1) and (scores["rmse"] >= scores["mae"]).all() and (scores["n"] == 78).all()


def test_star_impact(spark):
    rows = duck(tables("sf0.1"), """SELECT venue_id, attendance, stars_available, avg_ticket_price, importance, form_points,
        CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 WHEN home_goals < away_goals THEN 0 END AS points
        FROM (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1) WHERE status = 'FINISHED'""")
    found = econometrics.star_impact_ols(spark, tables("sf0.1")).toPandas().set_index(["venue_id", "target", "term"])
    expected = 0
    for venue, one in rows.groupby("venue_id"):
        for target, terms in econometrics.STAR_FITS.items():
            used = one.dropna(subset=[target, *terms])
            x, y = np.column_stack([np.ones(len(used)), used[list(terms)].to_numpy(float)]), used[target].to_numpy(float)
            if len(used) <= 4 or np.linalg.matrix_rank(x) < 4:
                continue
            beta = np.linalg.lstsq(x, y, rcond=None)[0]
            error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * np.sum((y - x @ beta) ** 2) / (len(used) - 4))
            part = found.loc[(venue, target)].loc[["intercept", *terms]]
            assert np.allclose(part["estimate"], beta, rtol=1e-6, atol=1e-6) and (part["n"] == len(used)).all()
            if y.std() and np.sum((y - x @ beta) ** 2) > 1e-8 * np.sum((y - y.mean()) ** 2):
                assert np.allclose(part["std_error"], error, rtol=1e-5)
            expected += 4
    assert len(found) == expected > 100
    exact = spark.createDataFrame([(1, "FINISHED", 100 * (n % 2) + 3 * n, n % 2, float(n), n % 3 % 2, 7, 1, 0) for n in range(9)],
                                  "venue_id int, status string, attendance int, stars_available int, avg_ticket_price double, importance int, form_points int, home_goals int, away_goals int")
    perfect = econometrics.star_impact(exact).toPandas()
    assert set(perfect["target"]) == {"attendance"} and (perfect["std_error"] == 0).all() and perfect["p_value"].isna().all()

"""Per-venue revenue level and slope, updated as ledger entries are booked.

``applyInPandasWithState`` keeps, per venue, the monthly totals seen so far
and the filter's state vector, covariance and last filtered month. Entries may
come in any order and however late: one for a month that is already filtered,
or for the months that fix the initial state, refilters the venue's series from
the start, so the state always equals the filter run over the whole series in
batch. The months run through a closing month that the caller names and moves
forward; entries of later months wait in the state until then. The variances
are fixed per venue from the batch structural fit and arrive with the rows
through a join to that small table.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import statespace as ss
from ..plans.revenue import MIN_MONTHS, PERIOD, SOURCES, SPAN_MONTHS, SPAN_START, structural_fits, totals
from ..session import run_path, ship_package
from .common import append_batch_log, latest, run_available, table_stream

OUTPUT_SCHEMA = "venue_id int, month date, level double, slope double, n_months int"
STATE_SCHEMA = ("totals string, filtered int, a array<double>, P array<double>, init array<double>, "
                "variances array<double>")


def _month_index(d: dt.date, start: dt.date = SPAN_START) -> int:
    return (d.year - start.year) * 12 + d.month - start.month


def _month_of(i: int, start: dt.date = SPAN_START) -> dt.date:
    y, m = divmod(start.month - 1 + i, 12)
    return dt.date(start.year + y, m + 1, 1)


CLOSING_MONTH = _month_of(SPAN_MONTHS - 1)


def _series(totals_by_month: dict, last: int) -> np.ndarray:
    y = np.zeros(last + 1)
    for k, v in totals_by_month.items():
        if int(k) <= last:
            y[int(k)] = v
    return y


def _update(key, batches, state, last: int):
    """Take new entries into a venue's totals and filter its months up to number ``last``."""
    venue = int(key[0])
    if state.exists:
        totals_s, filtered, a, P, init, variances = state.get
        sums = {int(k): v for k, v in json.loads(totals_s).items()}
        a = np.array(a) if a is not None else None
        P = np.array(P) if P is not None else None
        init = np.array(init) if init is not None else None
        variances = np.array(variances) if variances is not None else None
    else:
        sums, filtered, a, P, init, variances = {}, -1, None, None, None, None
    touched = []
    for pdf in batches:
        if len(pdf) == 0:
            continue
        if variances is None:
            variances = pdf[["var_obs", "var_level", "var_slope", "var_seasonal"]].iloc[0].to_numpy(float)
        for idx, amt in zip(pdf["m"].to_numpy(), pdf["amount_m"].to_numpy()):
            sums[int(idx)] = sums.get(int(idx), 0.0) + float(amt)
            touched.append(int(idx))
    if not sums or variances is None or np.any(~np.isfinite(variances)):
        return

    def save(filtered_, a_, P_, init_):
        state.update((json.dumps(sums), filtered_, None if a_ is None else a_.tolist(),
                      None if P_ is None else P_.reshape(-1).tolist(),
                      None if init_ is None else init_.tolist(), variances.tolist()))

    touched = [month for month in touched if month <= last]
    if last <= filtered and not touched:
        save(filtered, a, P, init)
        return
    y = _series(sums, last)
    Z, T, RQR, H = ss.structural_system(variances, PERIOD)
    n_init = 2 * PERIOD
    first_change = min(touched) if touched else filtered + 1
    refilter = a is None or init is None or first_change <= filtered or first_change < n_init
    if refilter:
        if len(y) < MIN_MONTHS:
            save(-1, None, None, None)
            return
        init = ss.trend_initial_state(y, PERIOD, n_init)
        P0 = ss.initial_covariance(y, PERIOD, n_init)
        _ll, _st, _p, _v, a_last, P_last = ss.kalman_filter(y, Z, T, RQR, H, init, P0)
    else:
        m = len(a)
        a_pred, P_pred = T @ a, T @ P.reshape(m, m) @ T.T + RQR
        _ll, _st, _p, _v, a_last, P_last = ss.kalman_filter(y[filtered + 1:], Z, T, RQR, H, a_pred, P_pred)
    save(len(y) - 1, a_last, P_last, init)
    yield pd.DataFrame([(venue, _month_of(len(y) - 1), float(a_last[0]), float(a_last[1]), len(y))],
                       columns=["venue_id", "month", "level", "slope", "n_months"])


def ledger_amounts(ledger: DataFrame, start: dt.date = SPAN_START) -> DataFrame:
    """Amount in millions and month number of every entry since ``start``."""
    rows = ledger.withColumn("source", F.lower(F.trim("source"))).where(F.col("source").isin(*SOURCES))
    month = F.months_between(F.trunc("period_month", "month"), F.lit(start)).cast("int")
    amount = F.coalesce(F.col("amount_eur") / 1e6, F.lit(0.0))
    return rows.select("venue_id", month.alias("m"), amount.alias("amount_m")).where("m >= 0")


def _partial_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.groupby(["venue_id", "m"], as_index=False)["amount_m"].sum()


def venue_variances(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: the variances of the batch structural fit (one row each)."""
    fits = structural_fits(totals(spark, root)).where(F.col("kind") == "state")
    return fits.groupBy("venue_id").agg(*[F.first(c).alias(c) for c in
                                          ("var_obs", "var_level", "var_slope", "var_seasonal")])


def run_filter_stream(spark: SparkSession, root: str, variances: DataFrame, log_dir: str, checkpoint_dir: str,
                      files_per_trigger: int | None = None, closing_month: dt.date = CLOSING_MONTH) -> None:
    """Take the new ledger entries into the venues' states, with months through ``closing_month``."""
    ship_package(spark)
    last = _month_index(closing_month)

    def update(key, batches, state):
        return _update(key, batches, state, last)

    amounts = ledger_amounts(table_stream(spark, root, "revenue_ledger", files_per_trigger))
    # Months are summed before the shuffle, so a busy venue sends few rows to its task.
    sums = amounts.mapInPandas(_partial_totals, amounts.schema)
    states = sums.join(F.broadcast(variances), "venue_id").groupBy("venue_id").applyInPandasWithState(
        update, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    writer = (states.writeStream.outputMode("update").foreachBatch(append_batch_log(log_dir))
              .option("checkpointLocation", checkpoint_dir))
    run_available(writer)


def stream_kalman_update(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: revenue level and slope after the closing month, kept as
    filter state across micro-batches."""
    variances = venue_variances(spark, root).cache()
    log_dir = run_path(spark, root, "revenue_stream", "log")
    run_filter_stream(spark, root, variances, log_dir, run_path(spark, root, "revenue_stream", "checkpoint"))
    out = latest(spark.read.parquet(log_dir), ["venue_id"])
    return out.select(F.col("venue_id").cast("int"), "month", "level", "slope")

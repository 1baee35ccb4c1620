"""Gate sensor readings: validation, the gate flow panel, arrival curves, gate
load and zone staffing.

The readings table is the largest input. Every job here aggregates it once,
to the sums of each (match, gate, zone); everything after that works on the
panel, whose size is matches × gates × 4 × 11.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalise_token
from ..operators.spread import spread_rows
from ..sources.tables import Tables
from .matchdata import current_matches

ZONES = ("turnstiles", "security", "retail", "vip_catering")
# Service minutes per person (1/μ) in each zone.
SERVICE_MINUTES = {"security": 0.15, "retail": 1.0, "vip_catering": 1.5, "turnstiles": 0.06}
SLOT_MINUTES = 15
FIRST_SLOT = -120
N_SLOTS = 11
SLOTS = tuple(FIRST_SLOT + SLOT_MINUTES * i for i in range(N_SLOTS))
GATE = ("match_id", "gate_id")
# A task removes re-sent readings and sums the rest, each in a hash table of its own.
READINGS_PER_TASK = 125_000


READING_COLUMNS = ("reading_id", "match_id", "venue_id", "gate_id", "zone", "reading_at", "minutes_to_kickoff",
                   "people", "rain_flag", "rivalry_level", "star_factor", "received_at")


def classify_readings(readings: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """One row per distinct reading with its normalised zone and a status:
    'quarantined' when people is null or negative or the zone is unknown,
    else 'clean'.

    Re-sent readings are exact copies, so ``distinct()`` over the needed
    columns removes them exactly; it runs as a hash aggregate with a
    map-side partial, and only the listed columns are read and shuffled.
    """
    distinct = readings.select(*columns).distinct()
    zone = normalise_token(F.col("zone"))
    zone = F.when(zone.isin(*ZONES), zone)
    out = distinct.withColumn("zone", zone)
    faulty = F.col("people").isNull() | (F.col("people") < 0) | F.col("zone").isNull()
    return out.withColumn("status", F.when(faulty, "quarantined").otherwise("clean"))


PANEL_COLUMNS = ("reading_id", "match_id", "venue_id", "gate_id", "zone", "reading_at", "minutes_to_kickoff",
                 "people")


def clean_readings(spark: SparkSession, root: str, columns=READING_COLUMNS, by: tuple[str, ...] = ()) -> DataFrame:
    """The clean readings. With ``by``, one shuffle by these columns serves both the
    removal of re-sent readings and later sums per ``by`` and further columns."""
    readings = Tables(spark, root).gate_counts
    if by:
        readings = spread_rows(readings, *by, per_task=READINGS_PER_TASK)
    return classify_readings(readings, columns).where(F.col("status") == "clean")


def slot_of(minutes: Column) -> Column:
    return (FIRST_SLOT + SLOT_MINUTES * F.floor((minutes - FIRST_SLOT) / SLOT_MINUTES)).cast("int")


def flow_panel(clean: DataFrame, venues: DataFrame, match_max: tuple[str, ...] = ()) -> DataFrame:
    """The full (match, gate, zone, slot) grid with people, lambda and step.

    The grid covers gates 1..gate_count of the match's venue, the four zones
    and the eleven slots, for every match with a clean reading; cells without
    readings hold 0. ``step`` numbers each venue's slots without gaps, matches
    in kick-off order. Each column in ``match_max`` is added with its largest
    value over the match's clean readings.

    The readings are aggregated once, to one row per match, gate and zone with a
    sum for each slot, the match's kick-off and the ``match_max`` columns. That
    aggregate feeds both the per-match table that spans the grid and the sums
    joined into it, so it is checkpointed to the shared folder: the readings are
    scanned and shuffled once. Slots become rows only after the join.
    """
    from ..session import shared_dir

    rows = clean.withColumn("slot", slot_of(F.col("minutes_to_kickoff")))
    keys = ["match_id", "venue_id", "gate_id", "zone"]
    sums = {slot: f"_people_{i}" for i, slot in enumerate(SLOTS)}
    kickoff = F.unix_seconds("reading_at") - 60 * F.col("minutes_to_kickoff")
    posts = rows.groupBy(*keys).agg(*[F.sum(F.when(F.col("slot") == slot, F.col("people"))).alias(name) for slot, name in sums.items()],
                                    F.min(kickoff).alias("_kick"), *[F.max(c).alias(c) for c in match_max])
    shared_dir(clean.sparkSession)
    posts = posts.checkpoint()
    per_match = posts.groupBy("match_id", "venue_id").agg(F.min("_kick").alias("kickoff"),
                                                         *[F.max(c).alias(c) for c in match_max])
    # Ranks run over the per-match table (one row per match), not over readings.
    order = Window.partitionBy("venue_id").orderBy("kickoff", "match_id")
    per_match = per_match.withColumn("_rank", F.row_number().over(order))
    # Venues are a fixed-size dimension.
    dims = F.broadcast(venues.select("venue_id", "gate_count"))
    grid = (per_match.join(dims, "venue_id")
            .withColumn("gate_id", F.explode(F.sequence(F.lit(1), F.col("gate_count"))))
            .withColumn("zone", F.explode(F.array(*[F.lit(z) for z in ZONES]))))
    people = F.array(*[F.coalesce(name, F.lit(0)).cast("long") for name in sums.values()])
    panel = grid.join(posts.select(*keys, *sums.values()), keys, "left").select(
        *keys, "_rank", *match_max, F.posexplode(people).alias("_i", "people"))
    return panel.select(
        "match_id", F.col("venue_id").cast("int"), F.col("gate_id").cast("int"), "zone",
        (FIRST_SLOT + SLOT_MINUTES * F.col("_i")).cast("int").alias("slot"),
        "people", (F.col("people") / SLOT_MINUTES).alias("lambda"),
        (F.col("_i") + N_SLOTS * (F.col("_rank") - 1)).cast("int").alias("step"), *match_max)


def gate_flow_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per match, gate, zone and 15-minute slot: people and arrivals per
    minute from clean readings, the full grid filled."""
    return flow_panel(clean_readings(spark, root, PANEL_COLUMNS, by=GATE), Tables(spark, root).venues)


def arrival_curve_from(panel: DataFrame, band_width: float = 0.12) -> DataFrame:
    # 15·Σλ equals Σ people exactly; summing the integers avoids rounding noise.
    out = panel.groupBy("match_id", "slot").agg(F.sum("people").cast("double").alias("people"))
    return out.select("match_id", F.col("slot").cast("int"), "people",
                      ((1 - band_width) * F.col("people")).alias("low"),
                      ((1 + band_width) * F.col("people")).alias("high"))


def arrival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per match and slot: people arriving over all gates and zones, ±12%."""
    return arrival_curve_from(gate_flow_panel(spark, root))


def gate_load(spark: SparkSession, root: str, slot: int = -30) -> DataFrame:
    """Per match and gate: people in one slot and the gate's share of it."""
    panel = gate_flow_panel(spark, root).where(F.col("slot") == slot)
    per_gate = panel.groupBy("match_id", "gate_id").agg(F.sum("people").cast("double").alias("people"))
    totals = per_gate.groupBy("match_id").agg(F.sum("people").alias("_total"))
    out = per_gate.join(totals, "match_id")
    return out.select("match_id", F.col("gate_id").cast("int"), "people",
                      F.when(F.col("_total") != 0, F.col("people") / F.col("_total")).alias("share"))


def peak_slot(spark: SparkSession, root: str) -> DataFrame:
    """Per match: the slot with the most arrivals, the earliest on a tie."""
    curve = arrival_curve(spark, root)
    best = curve.groupBy("match_id").agg(F.max(F.struct("people", (-F.col("slot")).alias("neg"))).alias("_b"))
    return best.select("match_id", (-F.col("_b.neg")).cast("int").alias("peak_slot"),
                       F.col("_b.people").alias("peak_people"))


def zone_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per gate zone on clean readings, none dropped."""
    clean = clean_readings(spark, root, ("reading_id", "zone", "people"))
    return clean.select("reading_id", *[(F.col("zone") == z).cast("int").alias(f"zone_{z}") for z in ZONES])


def service_minutes(zone: Column) -> Column:
    pairs = []
    for z, m in SERVICE_MINUTES.items():
        pairs += [F.lit(z), F.lit(m)]
    return F.element_at(F.create_map(*pairs), zone)


def scenarios_from_fixtures(current: DataFrame, venues: DataFrame) -> DataFrame:
    """One scenario per scheduled match: capacity, rain flag, rivalry level
    (importance, plus one for a near opponent) and star factor."""
    sched = current.where(F.col("status") == "SCHEDULED")
    rows = sched.join(F.broadcast(venues.select("venue_id", "capacity")), "venue_id")
    near = F.coalesce((F.col("away_distance_km") < 400).cast("int"), F.lit(0))
    return rows.select(
        "match_id", F.col("capacity").cast("int"),
        F.coalesce((F.col("rain_mm") > 0).cast("int"), F.lit(0)).alias("rain_flag"),
        (F.col("importance") + near).cast("int").alias("rivalry_level"),
        F.col("stars_available").cast("int").alias("star_factor"))


def expand_scenarios(scenarios: DataFrame, gates: int = 6) -> DataFrame:
    """Every scenario row × the eleven slots × gates 1..n × the four zones."""
    out = (scenarios
           .withColumn("slot", F.explode(F.array(*[F.lit(s) for s in SLOTS])))
           .withColumn("gate_id", F.explode(F.sequence(F.lit(1), F.lit(gates))))
           .withColumn("zone", F.explode(F.array(*[F.lit(z) for z in ZONES]))))
    return out


def scenario_grid(spark: SparkSession, root: str, gates: int = 6) -> DataFrame:
    """Each scheduled-match scenario expanded to every slot, gate and zone."""
    t = Tables(spark, root)
    grid = expand_scenarios(scenarios_from_fixtures(current_matches(t.matches), t.venues), gates)
    return grid.select("match_id", F.col("slot").cast("int"), F.col("gate_id").cast("int"), "zone",
                       "capacity", "rain_flag", "rivalry_level", "star_factor")


def staffing(rows: DataFrame) -> DataFrame:
    """Heuristic queue figures per zone row carrying lambda, staff_pred and a
    roster count c (see the module of jobs for the formulas). Rows from
    ``zone_rows`` also carry staff as an exact fraction, which gives ceilings
    free of rounding."""
    mu = 1.0 / service_minutes(F.col("zone"))
    staff_ceil = exact_ceil(rows) if STAFF_UNITS in rows.columns else F.ceil("staff_pred")
    ideal = F.greatest(F.lit(1), staff_ceil).cast("int")
    capacity = F.greatest(F.lit(0.1), F.col("c") * mu)
    out = rows.withColumns({"ideal": ideal, "capacity": capacity})
    out = out.withColumn("rho", F.col("lambda") / F.col("capacity"))
    wait = (F.when(F.col("c") < F.col("ideal"), 0.8 * F.col("lambda"))
            .when(F.col("c") == F.col("ideal"),
                  1.0 / F.greatest(F.lit(0.01), F.col("capacity") - F.col("lambda"))))
    queue = F.when(F.col("rho") < 1, F.floor(2 * F.col("lambda"))).otherwise(F.floor(4 * F.col("lambda")))
    return out.withColumns({"wait_min": F.round(wait, 1), "queue": queue.cast("int")})


# Staff = people / 15 × service minutes is a multiple of 1 / STAFF_DIVISOR:
# STAFF_UNITS holds people × service minutes in hundredths, an exact integer,
# so ceilings and floors of staff (and of its sums) do not depend on rounding.
STAFF_UNITS = "_staff_units"
STAFF_DIVISOR = 100 * SLOT_MINUTES


def service_hundredths(zone: Column) -> Column:
    pairs = []
    for z, m in SERVICE_MINUTES.items():
        pairs += [F.lit(z), F.lit(round(100 * m))]
    return F.element_at(F.create_map(*pairs), zone)


def exact_ceil(rows: DataFrame) -> Column:
    return F.expr(f"({STAFF_UNITS} + {STAFF_DIVISOR - 1}) div {STAFF_DIVISOR}")


def zone_rows(spark: SparkSession, root: str, slot: int = -30) -> DataFrame:
    """Zone rows at one slot: lambda, staff = lambda × service minutes and a
    roster of ceil(staff)."""
    return with_staff(gate_flow_panel(spark, root).where(F.col("slot") == slot))


def with_staff(rows: DataFrame) -> DataFrame:
    """Add staff_pred = lambda × service minutes, the exact staff fraction
    and a roster c = ceil(staff) to rows carrying zone, people and lambda."""
    staff = F.col("lambda") * service_minutes(F.col("zone"))
    units = (F.col("people") * service_hundredths(F.col("zone"))).cast("long")
    out = rows.withColumns({"staff_pred": staff, STAFF_UNITS: units})
    return out.withColumn("c", exact_ceil(out).cast("int"))


def zone_staffing(spark: SparkSession, root: str, slot: int = -30) -> DataFrame:
    """Per zone row: ideal staff, service capacity, load, wait and queue."""
    out = staffing(zone_rows(spark, root, slot))
    return out.select("match_id", F.col("gate_id").cast("int"), "zone", "ideal", "capacity",
                      "rho", "wait_min", "queue")


def balance(rows: DataFrame, slack: int = 8) -> DataFrame:
    """Per match: required = floor(Σ staff_pred) (exact when the rows carry
    staff as a fraction), rostered = Σ c, and the status."""
    if STAFF_UNITS in rows.columns:
        required = F.expr(f"floor(sum({STAFF_UNITS}) div {STAFF_DIVISOR})")
    else:
        required = F.floor(F.sum("staff_pred"))
    agg = rows.groupBy("match_id").agg(required.cast("long").alias("required"),
                                       F.sum("c").cast("long").alias("rostered"))
    status = (F.when(F.col("rostered") < F.col("required"), "deficit")
              .when(F.col("rostered") > F.col("required") + slack, "waste").otherwise("balanced"))
    return agg.withColumn("status", status)


def staffing_balance(spark: SparkSession, root: str, slot: int = -30, slack: int = 8) -> DataFrame:
    """Per match: required staff against rostered staff with a slack of eight."""
    return balance(zone_rows(spark, root, slot), slack).select("match_id", "required", "rostered", "status")


SARIMAX_SCHEMA = ("venue_id int, gate_id int, zone string, step int, forecast double, lower double, "
                  "upper double, actual bigint")
SEASON = N_SLOTS
HELD_OUT = N_SLOTS
MIN_STEPS = 3 * N_SLOTS
REGRESSORS = ("rain_flag", "rivalry_level", "star_factor")


# Series of one venue share their steps, so they are fitted together in
# batches; a venue's gates are split into slices so that no task holds more
# than this many gates' series.
GATES_PER_BATCH = 12


def _sarimax_group(pdf, interval: float):
    import numpy as np
    import pandas as pd

    from ..functions.distributions import normal_quantile
    from ..operators.statespace import fit_sarma_regressions

    names = [c.split(" ")[0] for c in SARIMAX_SCHEMA.split(", ")]
    z = normal_quantile(0.5 + interval / 2)
    by_length: dict[int, list] = {}
    for _key, one in pdf.sort_values(["gate_id", "zone", "step"]).groupby(["gate_id", "zone"], sort=False):
        if len(one) >= MIN_STEPS:
            by_length.setdefault(len(one), []).append(one)
    parts = []
    for series in by_length.values():
        Y = np.stack([one["people"].to_numpy(float) for one in series])
        X = np.stack([np.column_stack([np.ones(len(one))] + [one[c].to_numpy(float) for c in REGRESSORS])
                      for one in series])
        fc, sd, _params, _ok = fit_sarma_regressions(Y, X, HELD_OUT, SEASON)
        for i, one in enumerate(series):
            tail = one.iloc[-HELD_OUT:]
            parts.append(pd.DataFrame({
                "venue_id": tail["venue_id"].to_numpy(), "gate_id": tail["gate_id"].to_numpy(),
                "zone": tail["zone"].to_numpy(), "step": tail["step"].to_numpy(), "forecast": fc[i],
                "lower": fc[i] - z * sd[i], "upper": fc[i] + z * sd[i], "actual": tail["people"].to_numpy()},
                columns=names))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=names)


def gate_flow_sarimax(spark: SparkSession, root: str, interval: float = 0.90) -> DataFrame:
    """Per venue, gate and zone series: a seasonal ARIMA (1,0,1)(1,0,1) with
    season 11 and the match's rain, rivalry and star regressors, fitted on
    all but the last 11 steps, which it forecasts with an interval.

    Each series gets its own fit. The series of a slice of a venue's gates
    share their steps and form one ``applyInPandas`` group, where one
    vectorised Kalman filter runs over all of them; the groups (bounded by
    the slice's gates × 4 zones × the venue's steps) are spread over all
    cores.
    """
    from ..operators.spread import spread
    from ..session import ship_package

    ship_package(spark)
    panel = flow_panel(clean_readings(spark, root, by=GATE), Tables(spark, root).venues, REGRESSORS)
    rows = panel.select("venue_id", "gate_id", "zone", "step", "people", *REGRESSORS)
    rows = rows.withColumn("_slice", ((F.col("gate_id") - 1) / GATES_PER_BATCH).cast("int"))
    keys = ["venue_id", "_slice"]
    return spread(rows, *keys).groupBy(*keys).applyInPandas(lambda pdf: _sarimax_group(pdf, interval),
                                                            SARIMAX_SCHEMA)

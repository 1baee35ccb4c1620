"""Gate queues, attendance drivers, star players and the live match state on worked cases."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_match, duck
from tests.conftest import tables
from tifo.plans import crowd, econometrics, feeds, matchday, matchday_sql
from tifo.plans.matchdata import current_matches
from tifo.sources.feeds import MATCH_DOC
from tifo.sources.tables import SCHEMAS, Tables
from tifo.streaming import pulse


def test_queue_grows_and_is_served(spark):
    # Two at retail serve 10 in five minutes.
    people = [(-10, 14), (-5, 4), (0, 25), (5, 0), (15, 6)]
    clean = spark.createDataFrame([(1, 2, "retail", m, p) for m, p in people] + [(1, 3, "retail", 0, 5), (1, 4, "retail", 0, 9)],
                                  "match_id long, gate_id int, zone string, minutes_to_kickoff int, people int")
    staff = spark.createDataFrame([(1, 2, "retail", 2), (1, 3, "retail", 1), (1, 4, "retail", None)], "match_id long, gate_id int, zone string, staff int")
    found = {r["gate_id"]: tuple(r)[4:] for r in matchday.replay_queues(clean, staff).collect()}
    assert found == {2: (15.0, 0, 0.0, 20), 3: (0.0, None, 0.0, 0)}


def test_panel_of_odd_readings(spark):
    kick = 1_714_588_200
    rows = [(7, 1, 1, "retail", -120, 5), (7, 1, 1, "retail", -106, 6), (7, 1, 2, "security", 44, 3),
            (7, 1, 1, "retail", 45, 100), (7, 1, 9, "retail", 0, 100), (7, 1, None, "retail", 0, 100), (7, 1, 1, "retail", None, 100),  # in no cell
            (6, 1, 1, "retail", 60, 1), (8, None, 1, "retail", 0, 1), (9, 5, 1, "retail", 0, 1)]
    clean = spark.createDataFrame(rows, "match_id long, venue_id int, gate_id int, zone string, minutes_to_kickoff int, people int").withColumn(
        "reading_at", F.timestamp_seconds(F.lit(kick) + 60 * F.coalesce("minutes_to_kickoff", F.lit(0)) + F.col("match_id")))
    found = crowd.flow_panel(clean, spark.createDataFrame([(1, 2)], "venue_id int, gate_count int")).toPandas()
    assert len(found) == 2 * 2 * 4 * 11 and found["people"].notna().all()
    some = found[found["people"] > 0].sort_values("slot")
    assert [tuple(r) for r in some[["match_id", "gate_id", "zone", "slot", "people", "step"]].itertuples(index=False)] == [
        (7, 1, "retail", -120, 11, 11), (7, 2, "security", 30, 3, 21)]


def test_field_differences(spark):
    club = spark.createDataFrame([(1, "FINISHED", "2024-05-01 18:30:00", 7, 8, 2, None), (2, "FINISHED", "2024-05-01 18:30:00", 7, 8, 0, 0)],
                                 "match_id long, status string, kick string, home_team_id int, away_team_id int, home_goals int, away_goals int")
    entry = '{{"id": {}, "utcDate": "2024-05-01T18:{}:00Z", "status": "FINISHED", "homeTeam": {{"id": 7}}, "score": {{"fullTime": {{"home": {}, "away": 1}}}}}}'
    rows = [(1, entry.format(1, 30, 2)), (2, entry.format(2, 45, "null")), (3, entry.format(3, 30, 2))]
    payload = F.format_string('{"matches": [%s]}', "text")
    feed = spark.createDataFrame(rows, "match_id long, text string").select("match_id", F.from_json(payload, MATCH_DOC)["matches"][0].alias("m"))
    found = {tuple(r) for r in feeds.differing_fields(feed, club.withColumn("kickoff_at", F.to_timestamp("kick"))).collect()}
    assert found == {(1, "away_goals", "1", None), (2, "kickoff", "2024-05-01T18:45:00Z", "2024-05-01T18:30:00Z"), (2, "away_goals", "1", "0"),
                     (3, "match", None, None)}


def test_drivers_add_up(spark):
    root = tables("sf0.1")
    found = econometrics.attendance_drivers(spark, root).toPandas()
    current = current_matches(Tables(spark, root).matches)
    rows = econometrics.attendance_fit_rows(current).select("match_id", "venue_id", "attendance").toPandas().set_index("match_id")
    rows = rows[rows["venue_id"].isin(found["venue_id"])]
    gap = rows["attendance"] - rows.groupby("venue_id")["attendance"].transform("mean")
    sums = found.groupby("match_id")["effect"].sum()
    assert len(sums) == len(rows) > 0 and np.allclose(sums, gap.loc[sums.index], atol=1e-4)
    assert (found.groupby("match_id")["rank"].apply(sorted).map(tuple) == tuple(range(1, 10))).all()
    assert np.allclose(found.groupby(["venue_id", "driver"])["effect"].sum(), 0, atol=1e-2)
    ordered = found.sort_values(["match_id", "rank"])
    assert ((ordered["effect"].abs().diff() <= 0) | (ordered["rank"] == 1)).all()
    fitted = econometrics.ols_predict(spark, root).toPandas().set_index("match_id")["residual"]
    unexplained = found[found["driver"] == "unexplained"].set_index("match_id")["effect"]
    assert np.allclose(unexplained, fitted.loc[unexplained.index], atol=1e-6)


def test_pulse_events_carry_one_figure(spark):
    at = F.timestamp_seconds(F.lit(1_714_588_500))
    readings = spark.createDataFrame([(1, 7, "Retail", 5), (1, 7, "Retail", 5), (2, 7, "retail", None), (3, None, "security", 4)],
                                     "reading_id long, match_id long, zone string, people int").withColumn("reading_at", at)
    lines = spark.createDataFrame([(1, 7, " a1 ", 2, 1.5), (1, 7, " a1 ", 2, 1.5), (2, 7, "A1", -1, 1.25), (3, 8, "A1", 1, None), (4, 7, "B2", 1, 9.0)],
                                  "txn_id long, match_id long, product_code string, units int, unit_price double").withColumn("sold_at", at)
    faces = spark.createDataFrame([(1, 7, "Happy"), (2, 7, None)], "detection_id long, match_id long, emotion string").withColumn("captured_at", at)
    products = spark.createDataFrame([("A1",)], "product_code string")
    assert pulse.sent_events(readings, lines, products).columns == ["kind", "id", "match_id", "window_start", "amount"]
    found = {r["match_id"]: tuple(r)[2:] for r in pulse.quarters(readings, lines, faces, products).collect()}
    assert found == {7: (5, 1.75, 2, 150.0), 8: (0, 0.0, 0, 0.0), None: (4, 0.0, 0, 0.0)}


def test_pulse_counts_rows_once_over_batches_and_restarts(spark, scratch):
    src, root = tables("odd"), os.path.join(scratch, "tables")
    names = ("gate_counts", "pos_transactions", "face_detections")
    parts = {}
    for name in names:
        rows = pq.read_table(os.path.join(src, f"{name}.parquet"))
        order = np.random.default_rng(5).permutation(rows.num_rows)
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        parts[name] = [rows.take(p) for p in np.array_split(order, 3)]
    spark.createDataFrame(Tables(spark, src).products.collect(), SCHEMAS["products"]).write.parquet(os.path.join(root, "products.parquet"))
    table, checkpoint = os.path.join(scratch, "pulse"), os.path.join(scratch, "checkpoint")
    for batch in range(3):
        for name in names:
            pq.write_table(parts[name][batch], os.path.join(root, f"{name}.parquet", f"part-{batch}.parquet"))
            if name == "gate_counts" and batch:  # readings of the batch before, sent again
                pq.write_table(parts[name][batch - 1], os.path.join(root, f"{name}.parquet", f"again-{batch}.parquet"))
        pulse.run_pulse_stream(spark, root, table, checkpoint)
    found = pulse.read_pulse(spark, table).toPandas()
    assert_frames_match(found, duck(src, matchday_sql.MATCHDAY_PULSE_SQL), ["match_id", "window_start"])

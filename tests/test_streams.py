"""Streams equal their batch form, also when the input arrives in several
files and the stream is restarted from its checkpoint."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_match
from tests.conftest import tables
from tifo.streaming import mood as mood_stream
from tifo.streaming import readings, scoring


def _split_table(src_root: str, name: str, dst_root: str, order: str, parts: int) -> list[str]:
    """Write ``name`` as part files in arrival order; returns the part paths
    (the first is written, the rest are returned for the caller to add)."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    table = table.sort_by([(order, "ascending")])
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    chunks = np.array_split(np.arange(table.num_rows), parts)
    staged = []
    for i, idx in enumerate(chunks):
        staged.append((os.path.join(folder, f"part-{i:03d}.parquet"), table.take(idx)))
    return folder, staged


def _add(staged_item):
    path, part = staged_item
    pq.write_table(part, path + ".tmp")
    os.replace(path + ".tmp", path)


def test_mood_stream_equals_batch_after_restart(spark, scratch):
    src = tables("sf0.01")
    _folder, staged = _split_table(src, "face_detections", scratch, "received_at", 4)
    log, cp = os.path.join(scratch, "log"), os.path.join(scratch, "cp")
    for item in staged[:2]:
        _add(item)
    mood_stream.run_mood_stream(spark, scratch, log, cp, files_per_trigger=1)
    for item in staged[2:]:
        _add(item)
    mood_stream.run_mood_stream(spark, scratch, log, cp, files_per_trigger=1)  # restart, same checkpoint
    got = mood_stream.read_mood_table(spark, log).toPandas()
    want = mood_stream.batch_mood_windows(spark.read.parquet(os.path.join(src, "face_detections.parquet"))).toPandas()
    assert_frames_match(got, want, ["venue_id", "window_start"])
    finished = mood_stream.finished_windows(spark, log)
    late = want["window_start"].max() - pd.Timedelta(hours=mood_stream.LATENESS_HOURS)
    assert finished.count() == (want["window_end"] <= late).sum() > 0
    assert finished.select("venue_id", "window_start").distinct().count() == finished.count()


def test_match_scoring_stream_equals_batch(spark, scratch):
    src = tables("sf0.1")
    _folder, staged = _split_table(src, "matches", scratch, "updated_at", 3)
    for item in staged:
        _add(item)
    pq.write_table(pq.read_table(os.path.join(src, "venues.parquet")), os.path.join(scratch, "venues.parquet"))
    from tifo.plans.econometrics import attendance_fit
    from tifo.plans.matchdata import current_matches
    from tifo.sources.tables import Tables

    fit = attendance_fit(current_matches(Tables(spark, src).matches))
    log, cp = os.path.join(scratch, "log"), os.path.join(scratch, "cp")
    scoring.run_scoring_stream(spark, scratch, fit, log, cp, files_per_trigger=1)
    got = scoring.read_scored(spark, log).toPandas()
    want = scoring.batch_match_score(spark, src).toPandas()
    assert len(got) > 0
    assert_frames_match(got, want, ["match_id"])


def test_gate_ingest_keeps_readings_of_an_older_file(spark, scratch):
    src = tables("odd")
    _folder, staged = _split_table(src, "gate_counts", scratch, "received_at", 2)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for item in reversed(staged):
        _add(item)
        readings.ingest_readings(spark, scratch, out, cp)
    ids = spark.read.parquet(os.path.join(src, "gate_counts.parquet")).select("reading_id").distinct().count()
    found = readings.ingested(spark, out)
    assert found.count() == found.select("reading_id").distinct().count() == ids


def test_gate_ingest_restart_keeps_each_reading_once(spark, scratch):
    src = tables("odd")
    _folder, staged = _split_table(src, "gate_counts", scratch, "received_at", 3)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    _add(staged[0])
    readings.ingest_readings(spark, scratch, out, cp)
    for item in staged[1:]:
        _add(item)
    readings.ingest_readings(spark, scratch, out, cp)
    readings.ingest_readings(spark, scratch, out, cp)  # nothing new: no change
    clean = readings.ingested(spark, out, "clean")
    quarantine = readings.ingested(spark, out, "quarantined")
    both = clean.unionByName(quarantine)
    assert both.count() == readings.ingested(spark, out).count()
    distinct_ids = spark.read.parquet(os.path.join(src, "gate_counts.parquet")).select("reading_id").distinct().count()
    assert both.count() == distinct_ids
    assert both.select("reading_id").distinct().count() == distinct_ids
    faulty = F.col("people").isNull() | (F.col("people") < 0) | F.col("zone").isNull()
    assert quarantine.count() > 0
    assert quarantine.where(~faulty).count() == 0
    assert clean.where(faulty).count() == 0

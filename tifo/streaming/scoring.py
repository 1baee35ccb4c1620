"""Live scoring of match records as they arrive.

Each micro-batch keeps the latest version per match, scores it with a fixed
attendance fit (a small per-venue table joined to the stream's rows) and merges
it into the scored-match table, which keeps the latest version of each match. So
it equals scoring the current match table in batch, and a batch that is run again
after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ols import predict_expr
from ..operators.versions import latest_version
from ..plans.econometrics import attendance_fit
from ..plans.matchdata import ATTENDANCE_TERMS, current_matches, terms_present, with_attendance_terms
from ..session import run_path
from ..sources import published
from ..sources.tables import Tables
from .common import run_available, table_stream

SCORED = "match_id bigint, updated_at timestamp, predicted double, occupancy_pct double"


def score_rows(rows: DataFrame, fit: DataFrame, venues: DataFrame) -> DataFrame:
    """Predicted attendance clipped to [0, capacity] and occupancy; null
    when a term is missing or the venue has no fit."""
    terms = with_attendance_terms(rows)
    coef = F.broadcast(fit.where(F.col("status") == "ok").select("venue_id", "estimate"))
    cap = F.broadcast(venues.select("venue_id", "capacity"))
    out = terms.join(coef, "venue_id", "left").join(cap, "venue_id", "left")
    raw = F.when(terms_present(), predict_expr(F.col("estimate"), ATTENDANCE_TERMS))
    pred = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.col("capacity").cast("double")))
    return out.select("match_id", "updated_at", pred.alias("predicted"),
                      (100.0 * pred / F.col("capacity")).alias("occupancy_pct"))


def run_scoring_stream(spark: SparkSession, root: str, fit: DataFrame, table_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None) -> None:
    venues = Tables(spark, root).venues
    fit = fit.cache()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = latest_version(batch, "match_id", "updated_at")
        published.merge_keyed(score_rows(newest, fit, venues), table_dir, "match_id",
                              lambda rows: latest_version(rows, "match_id", "updated_at"))

    stream = table_stream(spark, root, "matches", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir))


def read_scored(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per match: its latest version, when that version is scorable."""
    cur = published.read_keyed(spark, table_dir, spark.createDataFrame([], SCORED))
    return cur.where(F.col("predicted").isNotNull()).select("match_id", "updated_at", "predicted",
                                                            "occupancy_pct")


def stream_match_score(spark: SparkSession, root: str) -> DataFrame:
    """Match records scored as they arrive; the final table holds one row per
    current match with every term present."""
    fit = attendance_fit(current_matches(Tables(spark, root).matches))
    table_dir = run_path(spark, root, "match_stream", "table")
    run_scoring_stream(spark, root, fit, table_dir, run_path(spark, root, "match_stream", "checkpoint"))
    return read_scored(spark, table_dir)


def batch_match_score(spark: SparkSession, root: str) -> DataFrame:
    """The same scoring over the current match table, for comparison."""
    t = Tables(spark, root)
    cur = current_matches(t.matches)
    out = score_rows(cur, attendance_fit(cur), t.venues)
    return out.where(F.col("predicted").isNotNull())

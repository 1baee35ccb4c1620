"""What happened on a matchday: queues at the gates, and one results row per match."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spread import spread_rows
from ..session import run_path
from ..sources import published
from ..sources.tables import Tables
from . import crowd, forecasts, mood, retail
from .matchdata import current_matches

POST = ("match_id", "gate_id", "zone")
READING_MINUTES = 5
# Queues of less than this are rounding noise.
NO_QUEUE = 0.001


def replay_queues(clean: DataFrame, staff: DataFrame) -> DataFrame:
    """Per post with clean readings and a staff figure: how its queue grew and shrank.

    In each reading people arrive and the staff serve what they can; the rest wait for
    the next one. A post has one reading per five minutes of a match, so its readings
    are folded in order inside one row.
    """
    flow = clean.groupBy(*POST, "minutes_to_kickoff").agg(F.sum("people").cast("double").alias("people"))
    series = flow.groupBy(*POST).agg(F.array_sort(F.collect_list(F.struct("minutes_to_kickoff", "people"))).alias("readings"))
    rows = series.join(staff.where("staff is not null"), list(POST))
    served = READING_MINUTES * F.greatest(F.lit(0.1), F.col("staff") / crowd.service_minutes(F.col("zone")))
    rows = rows.withColumn("served", served)

    def take(state, reading):
        left = state["queue"] + reading["people"] - F.col("served")
        queue = F.when(left < NO_QUEUE, 0.0).otherwise(left)
        minute = reading["minutes_to_kickoff"]
        grown = queue >= state["longest"] + NO_QUEUE
        return F.struct(queue.alias("queue"), F.when(grown, queue).otherwise(state["longest"]).alias("longest"),
                        F.when(grown, minute).otherwise(state["longest_at"]).alias("longest_at"),
                        F.when(minute < 0, queue).otherwise(state["at_kickoff"]).alias("at_kickoff"),
                        (state["queued"] + F.when(queue > 0, READING_MINUTES).otherwise(0)).alias("queued"))

    start = F.struct(F.lit(0.0).alias("queue"), F.lit(0.0).alias("longest"), F.lit(None).cast("int").alias("longest_at"),
                     F.lit(0.0).alias("at_kickoff"), F.lit(0).alias("queued"))
    return rows.withColumn("end", F.aggregate("readings", start, take)).select(
        "match_id", F.col("gate_id").cast("int"), "zone", "staff", F.col("end.longest").alias("max_queue"), F.col("end.longest_at").alias("max_queue_at"),
        F.col("end.at_kickoff").alias("queue_at_kickoff"), F.col("end.queued").alias("minutes_queued"))


def gate_queue_replay(spark: SparkSession, root: str) -> DataFrame:
    """Per match, gate and zone: the longest queue under the staff rostered last, when
    it stood, who still waited at kick-off, and for how long there was a queue."""
    t = Tables(spark, root)
    # One shuffle by gate serves the removal of re-sent readings and both groupings.
    readings = spread_rows(t.gate_counts, "match_id", "gate_id")
    clean = crowd.classify_readings(readings, ("reading_id", *POST, "minutes_to_kickoff", "people")).where("status = 'clean'")
    return replay_queues(clean, forecasts.rostered_staff(t.rosters))


def review(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``matchday_review``, not yet written."""
    t = Tables(spark, root)
    played = current_matches(t.matches).where("status = 'FINISHED'").join(
        F.broadcast(t.venues.select("venue_id", "capacity", "gate_count")), "venue_id", "left")  # a fixed-size table
    tills = retail.clean_pos(t.pos_transactions, t.products).where("status = 'clean'")
    posts = forecasts.rostered_staff(t.rosters).where(F.col("zone").isin(*crowd.ZONES) & (F.col("gate_id") >= 1))
    # Each source is brought to one row per match before it is joined.
    parts = [
        tills.groupBy("match_id").agg(F.sum("amount").alias("sales")),
        crowd.peak_slot(spark, root),
        mood.mood_aggregates(t.face_detections, ["match_id"]).select("match_id", "mood"),
        posts.join(played.select("match_id", "gate_count"), "match_id").where("gate_id <= gate_count").groupBy("match_id").agg(F.sum("staff").alias("staff")),
        t.player_sessions.where("session_type = 'match'").groupBy("match_id").agg(F.avg("fatigue_score").alias("fatigue")),
    ]
    rows = played
    for part in parts:
        rows = rows.join(part, "match_id", "left")
    return rows.select(
        "match_id", F.col("venue_id").cast("int"), "kickoff_at", "attendance",
        F.when(F.col("attendance").isNotNull(), F.least(F.lit(100.0), 100.0 * F.col("attendance") / F.col("capacity"))).alias("occupancy_pct"),
        (F.col("attendance") * F.col("avg_ticket_price")).alias("ticket_revenue"), "sales",
        F.when(F.col("attendance") != 0, F.col("sales") / F.col("attendance")).alias("per_head"),
        "peak_slot", "peak_people", "mood", "staff", "fatigue")


def matchday_review(spark: SparkSession, root: str) -> DataFrame:
    """One results row per played match: crowd, ticket income, till sales, gate peak,
    mood, staff on post and player fatigue. A figure that its source lacks is null.

    The rows are published as a table of the gold layer, so readers see the last
    complete review while a new one is written."""
    path = run_path(spark, root, "tables", "gold", "matchday_review")
    folder = f"{path}/data/{uuid.uuid4().hex}"
    review(spark, root).write.parquet(folder)
    published.publish(spark, path, {"matchday_review": folder})
    return spark.read.parquet(published.current(spark, path)["matchday_review"])

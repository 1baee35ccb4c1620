"""Live state of a match per quarter of an hour, from three streams.

Gate readings, till lines and face detections are one streaming query with one
checkpoint. Re-sent rows are recognised by their id however late they come, so the
ids seen are kept for good, in a state store on disk. Each micro-batch puts the
quarters that it changed into a keyed table, which always holds the current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_version
from ..plans.mood import emotion_score
from ..session import run_path
from ..sources import published
from ..sources.tables import Tables
from .common import run_available, state_on_disk, table_stream
from .readings import with_status

QUARTER_SECONDS = 900
KEYS = ["match_id", "window_start"]


def _event(kind: str, key: str, at: str, amount: Column) -> list[Column]:
    """Columns of one event. Its kind says what the amount counts; a missing amount is 0."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds(at) / QUARTER_SECONDS) * QUARTER_SECONDS)
    return [F.lit(kind).alias("kind"), F.col(key).alias("id"), "match_id", start.alias("window_start"),
            F.coalesce(amount, F.lit(0)).cast("double").alias("amount")]


def sent_events(readings: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Clean readings and lines of known products, as often as they were sent.

    All of them are shuffled by id to find the re-sent ones, so people and sales share
    one column."""
    codes = F.broadcast(products.select(F.col("product_code").alias("_code")))  # a fixed-size table
    gates = with_status(readings).where("status = 'clean'").select(*_event("gate", "reading_id", "reading_at", F.col("people")))
    tills = lines.join(codes, F.upper(F.trim("product_code")) == F.col("_code"), "left_semi").select(
        *_event("till", "txn_id", "sold_at", F.col("units") * F.col("unit_price")))
    return gates.unionByName(tills)


def quarters(readings: DataFrame, lines: DataFrame, faces: DataFrame, products: DataFrame) -> DataFrame:
    """Sums per match and quarter of an hour over clean readings, lines of known
    products, and faces."""
    seen = faces.select(*_event("face", "detection_id", "captured_at", emotion_score(F.col("emotion"))))
    events = sent_events(readings, lines, products).dropDuplicates(["kind", "id"]).unionByName(seen)

    def amount(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)

    return events.groupBy(*KEYS).agg(
        F.sum(amount("gate").cast("bigint")).alias("people"), F.sum(amount("till")).alias("sales"),
        F.sum((F.col("kind") == "face").cast("bigint")).alias("faces"), F.sum(amount("face")).alias("score"))


def keep_current(path: str):
    """A ``foreachBatch`` sink that puts changed quarters into the keyed table at
    ``path``. A batch that runs again after a stop puts in the same rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        published.merge_keyed(changed, path, "match_id", lambda rows: latest_version(rows, KEYS, "batch_id"))
        changed.unpersist()
    return write


def run_pulse_stream(spark: SparkSession, root: str, path: str, checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
    """Take all new rows of the three tables into the state table at ``path``."""
    readings, lines, faces = (table_stream(spark, root, name, files_per_trigger) for name in ("gate_counts", "pos_transactions", "face_detections"))
    state = quarters(readings, lines, faces, Tables(spark, root).products)
    with state_on_disk(spark):
        run_available(state.writeStream.outputMode("update").foreachBatch(keep_current(path)).option("checkpointLocation", checkpoint_dir))


def read_pulse(spark: SparkSession, path: str) -> DataFrame:
    """The current state: people, sales, faces and mood of each match and quarter."""
    return published.read_keyed(spark, path).select(*KEYS, "people", "sales", "faces", F.try_divide("score", "faces").alias("mood"))


def matchday_pulse(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, till sales and crowd mood per match and quarter of an hour."""
    path = run_path(spark, root, "pulse", "table")
    run_pulse_stream(spark, root, path, run_path(spark, root, "pulse", "checkpoint"))
    return read_pulse(spark, path)

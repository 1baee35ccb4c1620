"""Gate reading ingest as a stream: deduplicate re-sent readings within a
watermark on arrival time, then append them to one table partitioned by
status, so clean and quarantined readings land in separate folders. One
streaming query reads the readings once; the file sink's commit log makes
the output exactly-once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.crowd import ZONES
from ..functions.text import normalise_token
from ..session import run_path
from .common import run_available, state_on_disk, table_stream

COLUMNS = ("reading_id", "match_id", "venue_id", "gate_id", "zone", "reading_at", "minutes_to_kickoff",
           "people", "status")


def with_status(readings: DataFrame) -> DataFrame:
    """Normalised zone (null if unknown) and 'clean' / 'quarantined' status."""
    zone = normalise_token(F.col("zone"))
    out = readings.withColumn("zone", F.when(zone.isin(*ZONES), zone))
    faulty = F.col("people").isNull() | (F.col("people") < 0) | F.col("zone").isNull()
    return out.withColumn("status", F.when(faulty, "quarantined").otherwise("clean"))


def ingest_readings(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                    files_per_trigger: int | None = None) -> None:
    """Stream gate readings from ``root`` into ``out_dir/readings``,
    partitioned by status ('clean' / 'quarantined'). Files may come in any
    order, so the ids seen are kept for good: a time limit would drop new
    readings from an older file. The state store holds one id per reading, on disk."""
    stream = table_stream(spark, root, "gate_counts", files_per_trigger)
    deduped = stream.dropDuplicates(["reading_id"])
    rows = with_status(deduped).select(*COLUMNS)
    writer = (rows.writeStream.format("parquet").partitionBy("status")
              .option("path", f"{out_dir}/readings")
              .option("checkpointLocation", f"{checkpoint_dir}/readings"))
    with state_on_disk(spark):
        run_available(writer)


def ingested(spark: SparkSession, out_dir: str, status: str | None = None) -> DataFrame:
    """The readings written by ``ingest_readings``, all or those of one
    status; read through the sink's log, so only committed files count."""
    rows = spark.read.parquet(f"{out_dir}/readings")
    if status is not None:
        rows = rows.where(F.col("status") == status)
    return rows.select(*COLUMNS)


def gate_counts_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate, deduplicate and write gate readings; returns clean and
    quarantined readings together, one row per reading."""
    out_dir = run_path(spark, root, "gate_ingest", "tables")
    ingest_readings(spark, root, out_dir, run_path(spark, root, "gate_ingest", "checkpoints"))
    return ingested(spark, out_dir)

"""Crowd mood per venue and 10-minute capture window, from a stream of face
detections with late arrivals.

The aggregate runs in update mode with a watermark on capture time: state
for a window is dropped once the watermark passes its end plus the allowed
lateness, so state stays bounded. Each micro-batch appends the windows it
changed to a log. Windows behind the watermark can no longer change and are
appended to a table of finished windows; the view adds the open ones from the
end of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import MOOD, band
from ..plans.mood import emotion_score
from ..session import run_path
from .common import append_batch_log, is_dir, latest, run_available, table_stream

WINDOW = "10 minutes"
LATENESS_HOURS = 7
LATENESS = f"{LATENESS_HOURS} hours"
KEYS = ["venue_id", "window_start"]


def mood_windows(detections: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    scored = detections.withWatermark("captured_at", lateness).withColumn("_s", emotion_score(F.col("emotion")))
    agg = scored.groupBy("venue_id", F.window("captured_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_faces"), F.sum("_s").alias("_sum"))
    return agg.select("venue_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_faces", "_sum")


def finish(log_or_batch: DataFrame) -> DataFrame:
    mood = F.col("_sum") / F.col("n_faces")
    return log_or_batch.select(F.col("venue_id").cast("int"), "window_start", "window_end",
                               F.col("n_faces").cast("long"), mood.alias("mood"), band(mood, *MOOD).alias("band"))


def run_mood_stream(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                    files_per_trigger: int | None = None) -> None:
    """Take new detections into ``out_dir/changes``, then finish windows that are complete."""
    windows = mood_windows(table_stream(spark, root, "face_detections", files_per_trigger))
    writer = (windows.writeStream.outputMode("update").foreachBatch(append_batch_log(f"{out_dir}/changes"))
              .option("checkpointLocation", checkpoint_dir))
    run_available(writer)
    finish_windows(spark, out_dir)


def _open_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of each logged window that ends after the finished ones."""
    done = 0
    if is_dir(spark, f"{out_dir}/finished"):
        done = finished_windows(spark, out_dir).agg(F.max(F.unix_seconds("window_end"))).first()[0] or 0
    return latest(spark.read.parquet(f"{out_dir}/changes").where(F.unix_seconds("window_end") > done), KEYS)


def finish_windows(spark: SparkSession, out_dir: str) -> None:
    """Append the windows that no later detection may change to ``out_dir/finished``."""
    windows = _open_windows(spark, out_dir)
    newest = windows.agg(F.max(F.unix_seconds("window_start"))).first()[0] or 0
    final = F.unix_seconds("window_end") <= newest - LATENESS_HOURS * 3600
    windows.where(final).write.mode("append").parquet(f"{out_dir}/finished")


def finished_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/finished")


def read_mood_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished and open windows, each once."""
    return finish(finished_windows(spark, out_dir).unionByName(_open_windows(spark, out_dir)))


def stream_mood_index(spark: SparkSession, root: str) -> DataFrame:
    """Mood index per venue and 10-minute capture window over the face
    detection stream."""
    out_dir = run_path(spark, root, "mood_stream", "tables")
    run_mood_stream(spark, root, out_dir, run_path(spark, root, "mood_stream", "checkpoint"))
    return read_mood_table(spark, out_dir)


def batch_mood_windows(detections: DataFrame, window: str = WINDOW) -> DataFrame:
    """The same aggregate over a static table, for comparison."""
    scored = detections.withColumn("_s", emotion_score(F.col("emotion")))
    agg = scored.groupBy("venue_id", F.window("captured_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_faces"), F.sum("_s").alias("_sum"))
    return finish(agg.select("venue_id", F.col("w.start").alias("window_start"),
                             F.col("w.end").alias("window_end"), "n_faces", "_sum"))

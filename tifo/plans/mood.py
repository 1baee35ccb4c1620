"""Crowd mood from face detections: mood index and emotion distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import MOOD, band, map_values
from ..sources.tables import Tables

# Score of each emotion label; any other or missing label scores 50.
EMOTION_SCORES = {"Angry": 10, "Disgust": 5, "Fear": 20, "Happy": 100, "Neutral": 50,
                  "Sad": 20, "Surprise": 80}
UNKNOWN_SCORE = 50
EMOTIONS = tuple(EMOTION_SCORES)
NEGATIVE = ("Angry", "Disgust", "Fear", "Sad")


def emotion_score(emotion: Column) -> Column:
    return map_values(F.trim(emotion), EMOTION_SCORES, UNKNOWN_SCORE).cast("double")


def mood_aggregates(faces: DataFrame, by) -> DataFrame:
    scored = faces.withColumn("_score", emotion_score(F.col("emotion")))
    out = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_faces"),
                                  F.coalesce(F.avg("_score"), F.lit(0.0)).alias("mood"),
                                  F.avg("confidence").alias("mean_confidence"))
    return out.withColumn("band", band(F.col("mood"), *MOOD))


def mood_index(spark: SparkSession, root: str) -> DataFrame:
    """Per match: mood index from face emotions, its band and mean confidence."""
    out = mood_aggregates(Tables(spark, root).face_detections, ["match_id"])
    return out.select("match_id", F.col("n_faces").cast("long"), "mood", "band", "mean_confidence")


def emotion_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per match: count and share of each emotion, zeros included, and a
    'negative' roll-up; unknown labels count only in the total."""
    faces = Tables(spark, root).face_detections.withColumn("_e", F.trim("emotion"))
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col("_e") == e).alias(e) for e in EMOTIONS]
    wide = faces.groupBy("match_id").agg(*aggs)
    negative = sum((F.col(e) for e in NEGATIVE[1:]), F.col(NEGATIVE[0]))
    pairs = [F.struct(F.lit(e).alias("emotion"), F.col(e).alias("count")) for e in EMOTIONS]
    pairs.append(F.struct(F.lit("negative").alias("emotion"), negative.alias("count")))
    out = wide.select("match_id", "_total", F.inline(F.array(*pairs)))
    return out.select("match_id", "emotion", F.col("count").cast("long"),
                      (F.col("count") / F.col("_total")).alias("share"))

"""The current match table and the terms of the attendance regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import keyword_classify
from ..functions.timeparts import utc_date, utc_hour
from ..operators.versions import latest_version

# Regressors of the attendance model, in order.
ATTENDANCE_TERMS = ("price", "price_sq", "league_position", "importance", "night",
                    "temperature_c", "stars_available", "form_points", "away_distance_km")
# Kick-off hour (UTC) from which a match counts as a night match.
NIGHT_FROM_HOUR = 19


def current_matches(matches: DataFrame) -> DataFrame:
    """One row per match: the delivered version with the latest ``updated_at``."""
    return latest_version(matches, "match_id", "updated_at")


def home_result(home_goals: Column, away_goals: Column) -> Column:
    return (F.when(home_goals.isNull() | away_goals.isNull(), F.lit(None))
            .when(home_goals > away_goals, "win")
            .when(home_goals == away_goals, "draw")
            .otherwise("loss"))


def with_attendance_terms(df: DataFrame) -> DataFrame:
    """Add the nine regression terms as doubles (price² and the night flag derived)."""
    price = F.col("avg_ticket_price").cast("double")
    return df.withColumns({
        "price": price,
        "price_sq": price * price,
        "league_position": F.col("league_position").cast("double"),
        "importance": F.col("importance").cast("double"),
        "night": (utc_hour("kickoff_at") >= NIGHT_FROM_HOUR).cast("double"),
        "temperature_c": F.col("temperature_c").cast("double"),
        "stars_available": F.col("stars_available").cast("double"),
        "form_points": F.col("form_points").cast("double"),
        "away_distance_km": F.col("away_distance_km").cast("double"),
    })


def terms_present() -> Column:
    out = F.lit(True)
    for t in ATTENDANCE_TERMS:
        out = out & F.col(t).isNotNull()
    return out


def attendance_fit_rows(current: DataFrame) -> DataFrame:
    """Finished current matches with attendance and every term present."""
    return (with_attendance_terms(current)
            .where((F.col("status") == "FINISHED") & F.col("attendance").isNotNull() & terms_present())
            .withColumn("attendance", F.col("attendance").cast("double")))


def competition_class(col: str = "competition") -> Column:
    return keyword_classify(F.col(col))


def with_holiday_flag(matches: DataFrame, venues: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add is_holiday: 1 if the UTC day of kick-off is a holiday in the venue's city."""
    cities = F.broadcast(venues.select("venue_id", "city"))
    days = F.broadcast(holidays.select("city", F.col("holiday_date").alias("_day")).distinct())  # a fixed-size table
    rows = matches.withColumn("_day", utc_date("kickoff_at")).join(cities, "venue_id", "left")
    return rows.join(days.withColumn("_holiday", F.lit(1)), ["city", "_day"], "left").withColumn(
        "is_holiday", F.coalesce("_holiday", F.lit(0))).drop("_holiday", "_day", "city")

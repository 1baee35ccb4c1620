"""Feed jobs: fixtures, results, standings and weather flattened to tables,
team name matching, weather enrichment and the home-fixture fallback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import name_key
from ..functions.timeparts import utc_date, utc_text
from ..functions.weather import (CLIMATE_HUMIDITY, CLIMATE_RAIN_PCT, CLIMATE_TEMP_C, CLIMATE_WIND_KPH,
                                 weather_class as classify_weather)
from ..session import claim_output, run_path
from ..sources import feeds
from ..sources.tables import Tables
from .matchdata import current_matches

DEFAULT_TEAM = 1
UNMATCHED_VALUE_M = 200.0
UNMATCHED_RANK = 10
DEFAULT_AS_OF = dt.date(2024, 6, 30)
FORECAST_DAYS = 14


def quarantine_invalid(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write documents whose payload is not valid JSON to a quarantine table
    and return the count per endpoint."""
    docs = Tables(spark, root).feed_documents
    out_dir = out_dir or run_path(spark, root, "feeds", "quarantine")
    feeds.invalid_documents(docs).write.mode("overwrite").parquet(claim_output(spark, out_dir))
    back = spark.read.parquet(out_dir)
    return back.groupBy("endpoint").agg(F.count(F.lit(1)).cast("long").alias("invalid"))


def team_fixtures(docs: DataFrame, team_id: int | None = None) -> DataFrame:
    """Fixture rows per (team, match), the latest copy of each match; with
    ``team_id`` only that team's viewpoint."""
    views = feeds.viewpoint_rows(feeds.match_elements(docs))
    if team_id is not None:
        views = views.where(F.col("team_id") == team_id)
    latest = feeds.latest_copy(views.select("doc_id", "fetched_at", "team_id", F.col("m.id").alias("_id"),
                                            "m", "is_home", "opponent"), ["team_id", "_id"])
    return latest.select(F.col("team_id").cast("int"), *feeds.fixture_columns())


def fixtures_flatten(spark: SparkSession, root: str, team_id: int = DEFAULT_TEAM) -> DataFrame:
    """Fixture and result documents as one row per match seen from one team.
    Invalid payloads are skipped and quarantined, with their count per endpoint
    in a table beside them."""
    counts = claim_output(spark, run_path(spark, root, "feeds", "quarantine_counts"))
    quarantine_invalid(spark, root).write.mode("overwrite").parquet(counts)
    return team_fixtures(Tables(spark, root).feed_documents, team_id).drop("team_id")


def home_fixtures_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Per team: its home fixtures, or all its fixtures when it has none."""
    rows = team_fixtures(Tables(spark, root).feed_documents)
    # One row per (team, match) after the latest-copy step, so a team's
    # window is bounded by its fixtures, and the documents are parsed once.
    out = rows.withColumn("_any_home", F.max("is_home").over(Window.partitionBy("team_id")))
    keep = (F.col("is_home") == 1) | (F.col("_any_home") == 0)
    return out.where(keep).select("team_id", "match_id", "is_home", (F.col("_any_home") == 0).alias("fallback"))


def results_flatten(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each team's last ``n`` finished matches from result documents."""
    docs = Tables(spark, root).feed_documents
    elements = feeds.match_elements(docs, ["results"])
    latest = feeds.latest_copy(elements.select("doc_id", "fetched_at", F.col("m.id").alias("_id"), "m"), ["_id"])
    finished = latest.where(F.col("m.status") == "FINISHED")
    views = feeds.viewpoint_rows(finished.withColumn("doc_id", F.lit(0)).withColumn("fetched_at", F.lit(None)))
    ts = feeds.kickoff_ts(F.col("m.utcDate"))
    w = Window.partitionBy("team_id").orderBy(ts.desc(), F.col("m.id").desc())
    ranked = views.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    gf, ga = F.coalesce("gf", F.lit(0)), F.coalesce("ga", F.lit(0))
    outcome = F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L")
    return ranked.select(F.col("team_id").cast("int"), F.col("rank").cast("int"), F.col("m.id").alias("match_id"),
                         utc_date(ts).alias("match_date"), F.col("opponent_id").cast("int"),
                         gf.cast("int").alias("goals_for"), ga.cast("int").alias("goals_against"),
                         outcome.alias("outcome"))


def standings_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per team of the first standings block of each subject's latest document."""
    out = feeds.standings_rows(Tables(spark, root).feed_documents)
    return out.select("subject", "doc_id", *[F.col(c).cast("int") for c in
                                             ("position", "team_id")], "team_name",
                      *[F.col(c).cast("int") for c in ("played", "won", "draw", "lost", "goals_for",
                                                       "goals_against", "points")])


def weather_rows(docs: DataFrame) -> DataFrame:
    both = feeds.weather_day_rows(docs)
    latest = feeds.latest_copy(both, ["location", "kind", "date"])
    return latest.select("location", "kind", "date", "temp_c", "condition", "rain_pct", "wind_kph",
                         "humidity", "doc_id")


def weather_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecast and current-conditions documents, one row per
    location, kind and date (the latest document wins)."""
    return weather_rows(Tables(spark, root).feed_documents)


def weather_class(spark: SparkSession, root: str) -> DataFrame:
    """Each weather row classed heavy rain, rain, extreme cold, cloudy or clear."""
    rows = weather_flatten(spark, root)
    return rows.select("location", "kind", "date",
                       classify_weather(F.col("rain_pct"), F.col("temp_c"), F.col("condition")).alias("weather_class"))


def weather_enrich(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each scheduled match with its city's forecast when the date is 0 to
    14 days ahead and covered, else the monthly climate default."""
    t = Tables(spark, root)
    sched = current_matches(t.matches).where(F.col("status") == "SCHEDULED")
    rows = sched.join(F.broadcast(t.venues.select("venue_id", "city")), "venue_id").withColumn(
        "date", utc_date("kickoff_at"))
    fc = weather_rows(t.feed_documents).where(F.col("kind") == "forecast").select(
        F.col("location").alias("city"), "date", F.col("temp_c").alias("f_temp"),
        F.col("rain_pct").alias("f_rain"), F.col("wind_kph").alias("f_wind"), F.col("humidity").alias("f_hum"), F.lit(True).alias("covered"))
    ahead = F.datediff(F.col("date"), F.lit(as_of))
    out = rows.join(fc, ["city", "date"], "left")
    use = (ahead >= 0) & (ahead <= FORECAST_DAYS) & F.col("covered").isNotNull()
    climate = F.element_at(F.array(*[F.lit(float(v)) for v in CLIMATE_TEMP_C]), F.month("date"))
    return out.select(
        "match_id", "city",
        F.when(use, F.col("f_temp")).otherwise(climate).alias("temp_c"),
        F.when(use, F.col("f_rain")).otherwise(F.lit(CLIMATE_RAIN_PCT)).cast("int").alias("rain_pct"),
        F.when(use, F.col("f_wind")).otherwise(F.lit(CLIMATE_WIND_KPH)).alias("wind_kph"),
        F.when(use, F.col("f_hum")).otherwise(F.lit(CLIMATE_HUMIDITY)).cast("int").alias("humidity"),
        F.when(use, "forecast").otherwise("climate").alias("source"))


def feed_team_names(docs: DataFrame) -> DataFrame:
    el = feeds.match_elements(docs)
    names = el.select(F.explode(F.array(F.col("m.homeTeam.name"), F.col("m.awayTeam.name"))).alias("name"))
    return names.where(F.col("name").isNotNull()).distinct()


def match_names(names: DataFrame, teams: DataFrame) -> DataFrame:
    """First catalogue team (by id) whose lower-cased name contains the
    name's key token; defaults when none does.

    Distinct names meet the catalogue in a broadcast nested-loop join on a
    substring test; the catalogue is a fixed-size dimension, and the first
    match per name is a ``min_by`` aggregate.
    """
    keyed = names.withColumn("key_token", name_key(F.col("name")))
    cat = F.broadcast(teams.select("team_id", F.lower("team_name").alias("_lname"), "market_value_m", "league_rank"))
    hits = keyed.join(cat, F.col("_lname").contains(F.lower(F.col("key_token"))), "left")
    best = hits.groupBy("name", "key_token").agg(
        F.min_by(F.struct("team_id", "market_value_m", "league_rank"), "team_id").alias("_t"))
    return best.select("name", "key_token", F.col("_t.team_id").cast("int").alias("team_id"),
                       F.coalesce("_t.market_value_m", F.lit(UNMATCHED_VALUE_M)).alias("market_value_m"),
                       F.coalesce("_t.league_rank", F.lit(UNMATCHED_RANK)).cast("int").alias("league_rank"))


def team_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct team name of the fixture and result feeds matched to
    the team catalogue by its first significant token."""
    t = Tables(spark, root)
    return match_names(feed_team_names(t.feed_documents), t.teams)


def differing_fields(feed: DataFrame, club: DataFrame) -> DataFrame:
    """One row per match of ``feed`` (``match_id`` and a feed entry ``m``) and field whose
    value the current row of ``club`` does not share; see ``feed_reconciliation``."""
    score = F.col("m.score.fullTime")
    pairs = [("status", F.col("m.status"), F.col("status")),
             ("kickoff", utc_text(feeds.kickoff_ts(F.col("m.utcDate"))), utc_text("kickoff_at")),
             ("home_team", F.col("m.homeTeam.id"), F.col("home_team_id")), ("away_team", F.col("m.awayTeam.id"), F.col("away_team_id")),
             ("home_goals", score["home"], F.col("home_goals")), ("away_goals", score["away"], F.col("away_goals"))]
    fields = F.array(*[F.struct(F.lit(name).alias("field"), theirs.cast("string").alias("feed_value"), ours.cast("string").alias("club_value"))
                       for name, theirs, ours in pairs])
    differing = F.filter(fields, lambda f: f["feed_value"].isNotNull() & ~f["feed_value"].eqNullSafe(f["club_value"]))
    nothing = F.lit(None).cast("string")
    unknown = F.array(F.struct(F.lit("match").alias("field"), nothing.alias("feed_value"), nothing.alias("club_value")))
    rows = feed.join(club.withColumn("_known", F.lit(True)), "match_id", "left")
    return rows.select("match_id", F.inline(F.when(F.col("_known"), differing).otherwise(unknown)))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where results of the football service differ from the club's match table: one
    row per match and field, with both values as text.

    The newest document with a match counts. A value that the feed lacks is not
    compared; a match that the club does not know gives one row with field 'match'."""
    t = Tables(spark, root)
    docs = feeds.valid_documents(t.feed_documents, ["results"]).select("doc_id", "fetched_at", F.from_json("payload", feeds.MATCH_DOC).alias("j"))
    entries = docs.select("doc_id", "fetched_at", F.posexplode("j.matches").alias("place", "m")).where("m.id is not null")
    newest = F.struct("fetched_at", "doc_id", -F.col("place"))
    feed = entries.groupBy(F.col("m.id").alias("match_id")).agg(F.max_by("m", newest).alias("m"))
    return differing_fields(feed, current_matches(t.matches))

"""Parsers for the football and weather feed documents.

Payloads are JSON text. Validity is tested with ``try_parse_json`` and each
endpoint is parsed with ``from_json`` against a declared schema, so the whole
parse is a native expression over the document column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date, utc_hhmm

MATCH_DOC = ("matches array<struct<id:bigint, utcDate:string, status:string, matchday:int, "
             "stage:string, homeTeam:struct<id:int, name:string>, awayTeam:struct<id:int, name:string>, "
             "competition:struct<name:string, code:string>, "
             "score:struct<fullTime:struct<home:int, away:int>>>>")
STANDINGS_DOC = ("standings array<struct<type:string, table:array<struct<position:int, "
                 "team:struct<id:int, name:string>, playedGames:int, won:int, draw:int, lost:int, "
                 "goalsFor:int, goalsAgainst:int, goalDifference:int, points:int>>>>")
FORECAST_DOC = ("location struct<name:string>, forecast struct<forecastday:array<struct<date:string, "
                "day:struct<avgtemp_c:double, maxtemp_c:double, mintemp_c:double, "
                "condition:struct<text:string>, daily_chance_of_rain:double, maxwind_kph:double, "
                "avghumidity:double>>>>")
CURRENT_DOC = ("location struct<name:string>, current struct<temp_c:double, condition:struct<text:string>, "
               "precip_mm:double, wind_kph:double, humidity:double>")

MATCH_ENDPOINTS = ("fixtures", "results")


def is_valid_json(payload: Column) -> Column:
    return F.try_parse_json(payload).isNotNull()


def valid_documents(docs: DataFrame, endpoints) -> DataFrame:
    return docs.where(F.col("endpoint").isin(*endpoints) & is_valid_json(F.col("payload")))


def invalid_documents(docs: DataFrame) -> DataFrame:
    return docs.where(~is_valid_json(F.col("payload")))


def match_elements(docs: DataFrame, endpoints=MATCH_ENDPOINTS) -> DataFrame:
    """One row per element of ``matches[]`` in valid documents, with the
    document's id and fetch time."""
    valid = valid_documents(docs, endpoints)
    parsed = valid.select("doc_id", "fetched_at", F.from_json("payload", MATCH_DOC).alias("j"))
    return parsed.select("doc_id", "fetched_at", F.explode("j.matches").alias("m"))


def kickoff_ts(utc_text: Column) -> Column:
    return F.try_to_timestamp(utc_text)


def latest_copy(df: DataFrame, keys) -> DataFrame:
    """Per key, the copy from the latest ``fetched_at``, ties by greater doc_id."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys + ["fetched_at", "doc_id"]]
    best = df.groupBy(*keys).agg(F.max(F.struct("fetched_at", "doc_id", *rest)).alias("_b"))
    return best.select(*keys, "_b.*")


def viewpoint_rows(elements: DataFrame) -> DataFrame:
    """Two rows per match element: from the home and from the away team."""
    m = F.col("m")
    views = F.array(
        F.struct(m["homeTeam"]["id"].alias("team_id"), F.lit(1).alias("is_home"),
                 m["awayTeam"]["id"].alias("opponent_id"), m["awayTeam"]["name"].alias("opponent"),
                 m["score"]["fullTime"]["home"].alias("gf"), m["score"]["fullTime"]["away"].alias("ga")),
        F.struct(m["awayTeam"]["id"].alias("team_id"), F.lit(0).alias("is_home"),
                 m["homeTeam"]["id"].alias("opponent_id"), m["homeTeam"]["name"].alias("opponent"),
                 m["score"]["fullTime"]["away"].alias("gf"), m["score"]["fullTime"]["home"].alias("ga")))
    return elements.select("doc_id", "fetched_at", "m", F.inline(views))


def fixture_columns() -> list[Column]:
    ts = kickoff_ts(F.col("m.utcDate"))
    return [F.col("m.id").alias("match_id"), utc_date(ts).alias("match_date"),
            utc_hhmm(ts).alias("kickoff"), F.col("opponent"),
            F.col("m.competition.name").alias("competition"), F.col("is_home").cast("int"),
            F.col("m.matchday").cast("int").alias("matchday"), F.col("m.stage").alias("stage"),
            F.col("m.status").alias("status")]


WEATHER_ROW = ("struct<kind:string, date:date, temp_c:double, condition:string, rain_pct:int, "
               "wind_kph:double, humidity:int>")


def _forecast_days(j: Column) -> Column:
    return F.transform(j["forecast"]["forecastday"], lambda d: F.struct(
        F.lit("forecast").alias("kind"), F.try_to_date(d["date"]).alias("date"),
        d["day"]["avgtemp_c"].alias("temp_c"), d["day"]["condition"]["text"].alias("condition"),
        d["day"]["daily_chance_of_rain"].cast("int").alias("rain_pct"),
        d["day"]["maxwind_kph"].alias("wind_kph"), d["day"]["avghumidity"].cast("int").alias("humidity")))


def _current_day(j: Column) -> Column:
    c = j["current"]
    return F.array(F.struct(
        F.lit("current").alias("kind"), utc_date("fetched_at").alias("date"), c["temp_c"].alias("temp_c"),
        c["condition"]["text"].alias("condition"), F.lit(None).cast("int").alias("rain_pct"),
        c["wind_kph"].alias("wind_kph"), c["humidity"].cast("int").alias("humidity")))


def weather_day_rows(docs: DataFrame) -> DataFrame:
    """One row per location and day of valid weather documents: each day of
    a forecast document (kind 'forecast'), and the conditions of a current
    document on its fetch date (kind 'current').

    Both kinds come from one read of the documents: each payload is parsed
    with the schema of its endpoint and turned into an array of day rows,
    which is exploded.
    """
    valid = valid_documents(docs, ["weather_forecast", "weather_current"])
    is_forecast = F.col("endpoint") == "weather_forecast"
    fj = F.from_json("payload", FORECAST_DOC)
    cj = F.from_json("payload", CURRENT_DOC)
    location = F.when(is_forecast, fj["location"]["name"]).otherwise(cj["location"]["name"])
    days = F.when(is_forecast, _forecast_days(fj).cast(f"array<{WEATHER_ROW}>")).otherwise(
        _current_day(cj).cast(f"array<{WEATHER_ROW}>"))
    rows = valid.select("doc_id", "fetched_at", location.alias("location"), F.explode(days).alias("d"))
    return rows.select("doc_id", "fetched_at", "location", "d.*")


def standings_rows(docs: DataFrame) -> DataFrame:
    """Rows of the first standings block of each subject's latest valid document."""
    valid = valid_documents(docs, ["standings"]).select("doc_id", "fetched_at", "subject", "payload")
    latest = valid.groupBy("subject").agg(F.max(F.struct("fetched_at", "doc_id", "payload")).alias("_b"))
    parsed = latest.select("subject", F.col("_b.doc_id").alias("doc_id"),
                           F.from_json("_b.payload", STANDINGS_DOC).alias("j"))
    first = parsed.select("subject", "doc_id", F.try_element_at("j.standings", F.lit(1)).alias("s"))
    rows = first.where(F.col("s").isNotNull()).select("subject", "doc_id", F.explode("s.table").alias("r"))
    return rows.select("subject", "doc_id", F.col("r.position").alias("position"),
                       F.col("r.team.id").alias("team_id"), F.col("r.team.name").alias("team_name"),
                       F.col("r.playedGames").alias("played"), F.col("r.won").alias("won"),
                       F.col("r.draw").alias("draw"), F.col("r.lost").alias("lost"),
                       F.col("r.goalsFor").alias("goals_for"), F.col("r.goalsAgainst").alias("goals_against"),
                       F.col("r.points").alias("points"))

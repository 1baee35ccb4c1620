"""Feature rows for the attendance, match outcome and fatigue models.

Each builder joins fixed-size dimensions by broadcast and computes per-entity
history with windows: as-of form over a team's finished matches, and range
windows over days for a player's recent load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bands import OPPONENT_VALUE, SLEEP_QUALITY, band
from ..functions.calendar import month_name, snap_slot, weekday_name
from ..functions.timeparts import utc_date, utc_hour
from ..functions.weather import weather_class
from ..session import shared_dir
from ..sources import feeds as feed_parse
from ..sources.tables import Tables
from . import feeds
from .forecasts import absences_at_kickoff
from .matchdata import competition_class, current_matches, home_result, with_holiday_flag

DERBY_WITHIN_KM = 50
SEASON_START_MONTH = 7
DEFAULT_FORM = 0.6
# Defaults for sides the feeds do not describe.
OWN_FATIGUE, OPPONENT_FATIGUE = 35, 40
UNMATCHED_VALUE_M, UNMATCHED_RANK, OWN_RANK = 200.0, 10, 2
RIVAL_FORM = 0.4
OWN_GOALS, RIVAL_GOALS = (65, 29), (30, 40)
OWN_XG, OWN_XT, RIVAL_XG, RIVAL_XT = 1.8, 1.5, 1.0, 0.8


def as_of_form(finished: DataFrame, targets: DataFrame, n: int = 5) -> DataFrame:
    """Win share over each team's last ``n`` finished matches strictly
    before each target row (team_id, match_id, ts); ``DEFAULT_FORM`` without
    history. Finished rows carry their running figures and each target row
    takes the latest preceding ones."""
    per_team = Window.partitionBy("team_id").orderBy("ts", "match_id")
    done = finished.select("team_id", "ts", "match_id", (F.col("result") == "win").cast("int").alias("w"))
    done = done.select("team_id", "ts", "match_id",
                       F.sum("w").over(per_team.rowsBetween(-(n - 1), 0)).alias("_w"),
                       F.count(F.lit(1)).over(per_team.rowsBetween(-(n - 1), 0)).alias("_n"),
                       F.lit(None).cast("long").alias("_target"))
    tgt = targets.select("team_id", "ts", "match_id", F.lit(None).cast("long").alias("_w"),
                         F.lit(None).cast("long").alias("_n"), F.col("match_id").alias("_target"))
    timeline = done.unionByName(tgt)
    before = per_team.rowsBetween(Window.unboundedPreceding, -1)
    out = timeline.withColumns({"_pw": F.last("_w", ignorenulls=True).over(before),
                                "_pn": F.last("_n", ignorenulls=True).over(before)})
    share = F.when(F.col("_pn") > 0, F.round(F.col("_pw") / F.col("_pn"), 2)).otherwise(DEFAULT_FORM)
    return out.where(F.col("_target").isNotNull()).select("team_id", "match_id", share.alias("form"))


def _team_results(current: DataFrame) -> DataFrame:
    fin = current.where((F.col("status") == "FINISHED") & F.col("home_goals").isNotNull()
                        & F.col("away_goals").isNotNull())
    res = home_result(F.col("home_goals"), F.col("away_goals"))
    flip = F.when(res == "win", "loss").when(res == "loss", "win").otherwise(res)
    sides = F.array(F.struct(F.col("home_team_id").alias("team_id"), res.alias("result")),
                    F.struct(F.col("away_team_id").alias("team_id"), flip.alias("result")))
    return fin.select("match_id", F.col("kickoff_at").alias("ts"), F.inline(sides))


def attendance_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14 attendance features per scheduled match: competition class,
    month, weekday, kick-off slot, weather class, opponent level, derby and
    holiday flags, league position, star absences, promotion flag,
    temperature, home form and ticket price."""
    t = Tables(spark, root)
    cur = current_matches(t.matches)
    sched = with_holiday_flag(cur.where(F.col("status") == "SCHEDULED"), t.venues, t.holidays)
    weather = feeds.weather_enrich(spark, root).select("match_id", "temp_c", "rain_pct")
    teams = F.broadcast(t.teams.select(F.col("team_id").alias("away_team_id"),
                                       F.col("market_value_m").alias("_away_value")))
    form = as_of_form(_team_results(cur), sched.select(F.col("home_team_id").alias("team_id"), "match_id",
                                                       F.col("kickoff_at").alias("ts")))
    rows = (sched.join(weather, "match_id", "left").join(teams, "away_team_id", "left")
            .join(form.select("match_id", "form"), "match_id", "left"))
    day = utc_date("kickoff_at")
    level = band(F.coalesce(F.col("_away_value"), F.lit(UNMATCHED_VALUE_M)), *OPPONENT_VALUE)
    return rows.select(
        "match_id", competition_class().alias("competition"), month_name(day).alias("month"),
        weekday_name(day).alias("weekday"), snap_slot(utc_hour("kickoff_at")).alias("kickoff_slot"),
        weather_class(F.col("rain_pct"), F.col("temp_c"), F.lit(None).cast("string")).alias("weather"),
        F.element_at(F.create_map(F.lit("low"), F.lit(0), F.lit("mid"), F.lit(1), F.lit("high"), F.lit(2)),
                     level).alias("opponent_level"),
        (F.col("away_distance_km") < DERBY_WITHIN_KM).cast("int").alias("is_derby"),
        "is_holiday", F.col("league_position").cast("int"),
        (1 - F.col("stars_available")).cast("int").alias("star_absences"), F.lit(0).alias("promotion"),
        F.col("temp_c").alias("temperature_c"), F.coalesce("form", F.lit(DEFAULT_FORM)).alias("home_form"),
        F.col("avg_ticket_price").alias("price"))


def _scheduled_sides(docs: DataFrame) -> DataFrame:
    """Each scheduled fixture of the feeds seen from both of its teams, with
    the days since the team's and its rival's match before."""
    views = feed_parse.viewpoint_rows(feed_parse.match_elements(docs))
    sides = feed_parse.latest_copy(
        views.select("doc_id", "fetched_at", "team_id", F.col("m.id").alias("match_id"), "is_home",
                     F.col("opponent_id").alias("rival_id"), F.col("opponent").alias("rival"),
                     F.col("m.competition.name").alias("competition"), F.col("m.status").alias("status"),
                     feed_parse.kickoff_ts(F.col("m.utcDate")).alias("ts")), ["team_id", "match_id"])
    # Matches already played count as the match before.
    schedule = Window.partitionBy("team_id").orderBy("ts", "match_id")
    sides = sides.withColumn("rest", F.datediff(utc_date("ts"), F.lag(utc_date("ts")).over(schedule)))
    match = Window.partitionBy("match_id")
    home, away = (F.max(F.when(F.col("is_home") == side, F.col("rest"))).over(match) for side in (1, 0))
    return (sides.where(F.col("status") == "SCHEDULED")
            .withColumn("rival_rest", F.when(F.col("is_home") == 1, away).otherwise(home)))


def match_outcome_features(spark: SparkSession, root: str) -> DataFrame:
    """The 31 outcome features per scheduled fixture and team, from the feeds
    and the team catalogue: rival, competition, formations and motivation, venue
    side, ranks, absences, rest days, fatigue, market values, form, goals,
    expected goals and threat, and the own-minus-rival differences.

    Goals are season totals. Own form is the win share of the last results, the
    rival's the share of matches won in the standings."""
    t = Tables(spark, root)
    cat = t.teams.select("team_id", "market_value_m", "league_rank", "formation", "motivation", "xg_last5",
                         "xt_last5")
    own, rival = (F.broadcast(cat.select(*[F.col(c).alias(f"{side}_{c}") for c in cat.columns]))
                  for side in ("own", "rival"))
    standings = feeds.standings_flatten(spark, root).groupBy("team_id").agg(
        F.max_by(F.struct("position", "goals_for", "goals_against", "played", "won"), "doc_id").alias("_s"))
    results = feeds.results_flatten(spark, root).groupBy("team_id").agg(
        F.round(F.avg((F.col("outcome") == "W").cast("double")), 2).alias("_form"))
    # One row per team, joined for the own side and for the rival: it is
    # checkpointed so the standings and result documents are parsed once.
    shared_dir(spark)
    per_team = standings.join(results, "team_id", "full").checkpoint()
    absent = absences_at_kickoff(current_matches(t.matches), t.squad_status).checkpoint()
    rows = (_scheduled_sides(t.feed_documents)
            .join(own, F.col("team_id") == F.col("own_team_id"), "left")
            .join(rival, F.col("rival_id") == F.col("rival_team_id"), "left")
            .join(per_team.select("team_id", F.col("_s").alias("_so"), "_form"), "team_id", "left")
            .join(per_team.select(F.col("team_id").alias("rival_id"), F.col("_s").alias("_sr")), "rival_id", "left")
            .join(absent.withColumnRenamed("absences", "_out"), ["match_id", "team_id"], "left")
            .join(absent.select("match_id", F.col("team_id").alias("rival_id"), F.col("absences").alias("_rival_out")),
                  ["match_id", "rival_id"], "left"))

    def known(column: str, default: float) -> Column:
        return F.coalesce(F.col(column), F.lit(default))

    own_value, rival_value = (known(f"{side}_market_value_m", UNMATCHED_VALUE_M) for side in ("own", "rival"))
    own_form = known("_form", DEFAULT_FORM)
    won = F.round(F.col("_sr.won") / F.greatest(F.col("_sr.played"), F.lit(1)), 2)
    rival_form = F.coalesce(won, F.lit(RIVAL_FORM))
    own_xg, rival_xg = known("own_xg_last5", OWN_XG), known("rival_xg_last5", RIVAL_XG)
    own_xt, rival_xt = known("own_xt_last5", OWN_XT), known("rival_xt_last5", RIVAL_XT)
    return rows.select(
        "match_id", "team_id", "rival", competition_class().alias("competition"),
        F.col("own_formation").alias("formation_own"), F.col("rival_formation").alias("formation_rival"),
        F.col("own_motivation").alias("motivation_own"), F.col("rival_motivation").alias("motivation_rival"),
        "is_home", known("_so.position", OWN_RANK).alias("rank_own"),
        known("rival_league_rank", UNMATCHED_RANK).alias("rank_rival"),
        F.coalesce("_out", F.lit(0)).alias("absences_own"), F.coalesce("_rival_out", F.lit(0)).alias("absences_rival"),
        F.col("rest").alias("rest_days_own"), F.col("rival_rest").alias("rest_days_rival"),
        F.lit(OWN_FATIGUE).alias("fatigue_own"), F.lit(OPPONENT_FATIGUE).alias("fatigue_rival"),
        own_value.alias("value_own"), rival_value.alias("value_rival"), (own_value - rival_value).alias("value_diff"),
        own_form.alias("form_own"), rival_form.alias("form_rival"), (own_form - rival_form).alias("form_diff"),
        *[known(f"{table}.{goals}", default).alias(f"{goals}_{side}")
          for table, side, defaults in (("_so", "own", OWN_GOALS), ("_sr", "rival", RIVAL_GOALS))
          for goals, default in zip(("goals_for", "goals_against"), defaults)],
        own_xg.alias("xg_own"), rival_xg.alias("xg_rival"), (own_xg - rival_xg).alias("xg_diff"),
        own_xt.alias("xt_own"), rival_xt.alias("xt_rival"), (own_xt - rival_xt).alias("xt_diff"))


def fatigue_features(spark: SparkSession, root: str) -> DataFrame:
    """The fatigue feature row per labelled session: profile, recent load
    over the previous 7, 14 and 30 days, rest, tracking, match context and
    sleep."""
    t = Tables(spark, root)
    s = t.player_sessions.withColumn("_day", F.datediff("session_date", F.lit("1970-01-01")))
    by_day = Window.partitionBy("player_id").orderBy("_day")
    by_time = Window.partitionBy("player_id").orderBy("recorded_at", "session_id")
    is_match = (F.col("session_type") == "match").cast("int")
    s = s.withColumns({
        "minutes_7d": F.sum("minutes").over(by_day.rangeBetween(-7, -1)),
        "minutes_30d": F.sum("minutes").over(by_day.rangeBetween(-30, -1)),
        "matches_7d": F.sum(is_match).over(by_day.rangeBetween(-7, -1)),
        "matches_14d": F.sum(is_match).over(by_day.rangeBetween(-14, -1)),
        "rest_days": F.datediff("session_date", F.lag("session_date").over(by_time)),
        "_match_no": F.sum(is_match).over(by_time.rowsBetween(Window.unboundedPreceding, -1)),
        "last_match_minutes": F.last(F.when(is_match == 1, F.col("minutes")), ignorenulls=True).over(
            by_time.rowsBetween(Window.unboundedPreceding, -1)),
    })
    since = Window.partitionBy("player_id", "_match_no").orderBy("recorded_at", "session_id")
    s = s.withColumn("trainings_since_match",
                     F.sum((F.col("session_type") == "training").cast("int")).over(
                         since.rowsBetween(Window.unboundedPreceding, -1)))
    labelled = s.where(F.col("fatigue_score").isNotNull())
    prof = t.players.select("player_id", "team_id", "position", "birth_date", "height_cm", "weight_kg",
                            "injuries_season")
    cur = current_matches(t.matches).select("match_id", "home_team_id", "away_team_id", "away_distance_km",
                                            "temperature_c")
    teams = F.broadcast(t.teams.select("team_id", "market_value_m"))
    pitches = t.squad_status.where("surface is not null").groupBy("match_id").agg(
        F.max_by("surface", F.struct("reported_at", "status_id")).alias("surface"))
    rows = labelled.join(prof, "player_id", "left").join(cur, "match_id", "left").join(pitches, "match_id", "left")
    rows = rows.withColumn("opponent_id", F.when(F.col("team_id") == F.col("home_team_id"), F.col("away_team_id"))
                           .otherwise(F.col("home_team_id")))
    rows = rows.join(teams.select(F.col("team_id").alias("opponent_id"), F.col("market_value_m").alias("_opp_value")),
                     "opponent_id", "left")
    season_start = F.make_date(F.when(F.month("session_date") >= SEASON_START_MONTH, F.year("session_date"))
                               .otherwise(F.year("session_date") - 1), F.lit(SEASON_START_MONTH), F.lit(1))
    is_home = (F.col("team_id") == F.col("home_team_id")).cast("int")
    level = band(F.col("_opp_value"), *OPPONENT_VALUE)
    return rows.select(
        "session_id", "player_id", "position", F.col("session_type").alias("match_type"),
        "surface",
        F.floor(F.months_between("session_date", "birth_date") / 12).cast("int").alias("age"),
        "injuries_season", F.lit(None).cast("int").alias("recent_injury"),
        (F.datediff("session_date", season_start) / 7).cast("int").alias("season_week"),
        (F.coalesce("last_match_minutes", F.lit(0)) >= 60).cast("int").alias("starter"),
        F.coalesce("last_match_minutes", F.lit(0)).alias("last_match_minutes"),
        F.coalesce("minutes_7d", F.lit(0)).alias("minutes_7d"), F.coalesce("minutes_30d", F.lit(0)).alias("minutes_30d"),
        F.coalesce("matches_7d", F.lit(0)).alias("matches_7d"), F.coalesce("matches_14d", F.lit(0)).alias("matches_14d"),
        "sprints", "accelerations", "decelerations", "avg_hr_bpm", "rest_days",
        F.coalesce("trainings_since_match", F.lit(0)).alias("trainings_since_match"),
        (F.col("rpe") * F.col("minutes")).alias("training_load"),
        F.element_at(F.create_map(F.lit("low"), F.lit(1), F.lit("mid"), F.lit(2), F.lit("high"), F.lit(3)),
                     level).alias("opponent_level"),
        F.when(F.col("match_id").isNotNull(), is_home).alias("is_home"),
        F.when(is_home == 0, F.col("away_distance_km")).otherwise(F.lit(0)).alias("travel_km"),
        "temperature_c", "weight_kg",
        (F.col("weight_kg") / F.pow(F.col("height_cm") / 100.0, 2)).alias("bmi"),
        "distance_km", "hi_distance_km", "red_zone_pct", "rpe",
        band(F.col("sleep_hours"), *SLEEP_QUALITY).alias("sleep_quality"), "sleep_hours", "fatigue_score")

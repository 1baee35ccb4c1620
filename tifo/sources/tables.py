"""Declared schemas of the venue tables and a reader that applies them.

Reading with a declared schema means no inference pass and a stable plan; the
Parquet reader still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _D, _S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
_TS, _DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "venues": _schema(("venue_id", _I), ("venue_name", _S), ("city", _S), ("capacity", _I),
                      ("gate_count", _I), ("home_team_id", _I), ("opened_year", _I)),
    "teams": _schema(("team_id", _I), ("team_name", _S), ("league_code", _S),
                     ("market_value_m", _D), ("league_rank", _I), ("formation", _S),
                     ("motivation", _S), ("xg_last5", _D), ("xt_last5", _D)),
    "products": _schema(("product_code", _S), ("category", _S), ("product_name", _S),
                        ("unit_price", _D), ("stock_units", _I)),
    "matches": _schema(("match_id", _L), ("venue_id", _I), ("home_team_id", _I),
                       ("away_team_id", _I), ("competition", _S), ("stage", _S),
                       ("matchday", _I), ("kickoff_at", _TS), ("status", _S),
                       ("home_goals", _I), ("away_goals", _I), ("attendance", _I),
                       ("avg_ticket_price", _D), ("league_position", _I), ("importance", _I),
                       ("temperature_c", _D), ("rain_mm", _D), ("stars_available", _I),
                       ("form_points", _I), ("away_distance_km", _I), ("updated_at", _TS)),
    "gate_counts": _schema(("reading_id", _L), ("match_id", _L), ("venue_id", _I),
                           ("gate_id", _I), ("zone", _S), ("reading_at", _TS),
                           ("minutes_to_kickoff", _I), ("people", _I), ("rain_flag", _I),
                           ("rivalry_level", _I), ("star_factor", _I), ("received_at", _TS)),
    "players": _schema(("player_id", _L), ("team_id", _I), ("full_name", _S), ("position", _S),
                       ("birth_date", _DT), ("dominant_foot", _S), ("nationality", _S),
                       ("height_cm", _I), ("weight_kg", _D), ("injuries_season", _I),
                       ("contract_years", _I), ("international_caps", _I),
                       ("season_minutes", _I), ("season_goals", _I), ("market_value_m", _D),
                       ("updated_at", _TS)),
    "player_sessions": _schema(("session_id", _L), ("player_id", _L), ("match_id", _L),
                               ("session_date", _DT), ("session_type", _S), ("minutes", _I),
                               ("distance_km", _D), ("hi_distance_km", _D),
                               ("red_zone_pct", _D), ("sprints", _I), ("accelerations", _I),
                               ("decelerations", _I), ("avg_hr_bpm", _I), ("rpe", _D),
                               ("sleep_hours", _D), ("fatigue_score", _D),
                               ("recorded_at", _TS)),
    "pos_transactions": _schema(("txn_id", _L), ("match_id", _L), ("venue_id", _I),
                                ("outlet_id", _I), ("product_code", _S), ("sold_at", _TS),
                                ("units", _I), ("unit_price", _D), ("payment", _S)),
    "revenue_ledger": _schema(("entry_id", _L), ("venue_id", _I), ("period_month", _DT),
                              ("source", _S), ("amount_eur", _D), ("entry_kind", _S),
                              ("booked_on", _DT), ("memo", _S)),
    "feed_documents": _schema(("doc_id", _L), ("endpoint", _S), ("subject", _S),
                              ("fetched_at", _TS), ("payload", _S)),
    "face_detections": _schema(("detection_id", _L), ("match_id", _L), ("venue_id", _I),
                               ("camera_id", _I), ("captured_at", _TS), ("emotion", _S),
                               ("confidence", _D), ("received_at", _TS)),
    "holidays": _schema(("holiday_id", _I), ("city", _S), ("holiday_date", _DT), ("holiday_name", _S)),
    "rosters": _schema(("roster_id", _L), ("match_id", _L), ("gate_id", _I), ("zone", _S), ("staff", _I),
                       ("published_at", _TS)),
    "squad_status": _schema(("status_id", _L), ("match_id", _L), ("team_id", _I), ("absences", _I),
                            ("injured", _I), ("surface", _S), ("reported_at", _TS)),
}

#: The raw tables that the bronze layer loads.
TABLE_NAMES = tuple(name for name in SCHEMAS if name not in ("holidays", "rosters", "squad_status"))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).matches``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

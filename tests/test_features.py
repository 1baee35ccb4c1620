"""Feature rows against figures worked out from the raw documents."""

import json

import pandas as pd

from tests.conftest import tables
from tifo.plans import features


def _matches(root: str) -> dict:
    """The latest copy of every match in the fixture and result documents."""
    docs = pd.read_parquet(f"{root}/feed_documents.parquet").sort_values(["fetched_at", "doc_id"])
    found = {}
    for payload in docs[docs["endpoint"].isin(["fixtures", "results"])]["payload"]:
        try:
            listed = json.loads(payload).get("matches") or []
        except (TypeError, ValueError):
            continue
        found.update({match["id"]: match for match in listed})
    return found


def test_outcome_features_cover_every_scheduled_fixture_from_both_sides(spark):
    root = tables("sf0.1")
    matches = _matches(root)
    scheduled = {i for i, match in matches.items() if match["status"] == "SCHEDULED"}
    got = features.match_outcome_features(spark, root).toPandas()
    assert len(got) == 2 * len(scheduled) > 0 and set(got["match_id"]) == scheduled
    both = got[got["is_home"] == 1].merge(got[got["is_home"] == 0], on="match_id", suffixes=("_h", "_a"))
    assert len(both) == len(scheduled)
    assert (both["value_diff_h"] == -both["value_diff_a"]).all()
    assert both["rest_days_own_h"].equals(both["rest_days_rival_a"])

    row = got.sort_values(["match_id", "team_id"]).iloc[-1]
    days = sorted((pd.Timestamp(m["utcDate"]), i) for i, m in matches.items()
                  if row["team_id"] in (m["homeTeam"]["id"], m["awayTeam"]["id"]))
    at = [i for _, i in days].index(row["match_id"])
    assert row["rest_days_own"] == (days[at][0].normalize() - days[at - 1][0].normalize()).days


def test_holidays_absences_and_pitches_come_from_their_tables(spark):
    from tests.compare import duck

    root = tables("sf0.1")
    found = features.attendance_features(spark, root).toPandas()
    holidays = duck(root, """SELECT DISTINCT match_id FROM (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1)
        JOIN venues USING (venue_id) JOIN holidays USING (city) WHERE status = 'SCHEDULED' AND holiday_date = CAST(kickoff_at AS DATE)""")
    assert set(found[found["is_holiday"] == 1]["match_id"]) == set(holidays["match_id"])
    fatigue = features.fatigue_features(spark, root).toPandas()
    assert fatigue["session_id"].is_unique and set(fatigue["surface"].dropna()) <= {"natural", "hybrid", "artificial"} and fatigue["surface"].notna().any()
    outcome = features.match_outcome_features(spark, root).toPandas()
    assert outcome[["absences_own", "absences_rival"]].notna().all().all() and not outcome.duplicated(["match_id", "team_id"]).any()

"""Published tables: complete versions only, and merges that touch few buckets."""

import pytest

from tests.compare import assert_frames_match, duck
from tests.conftest import tables
from tifo.operators.versions import latest_version
from tifo.plans import feature_store

CURRENT = "cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1)"
FEATURE_REPORT_SQL = f"""
WITH {CURRENT}, done AS (SELECT * FROM cur WHERE status = 'FINISHED'),
lines AS (SELECT DISTINCT t.*, p.category FROM pos_transactions t JOIN products p ON upper(trim(t.product_code)) = p.product_code),
sales AS (SELECT match_id, sum(units * unit_price) AS sales FROM lines JOIN done USING (match_id) WHERE units * unit_price IS NOT NULL GROUP BY match_id),
units AS (SELECT match_id, category, sum(units) AS units FROM lines JOIN done USING (match_id) GROUP BY ALL),
tops AS (SELECT category, max(coalesce(units, 0)) AS top FROM (SELECT DISTINCT category FROM products) CROSS JOIN done LEFT JOIN units USING (match_id, category) GROUP BY category)
SELECT 'attendance' AS table_name, count(*) AS n_rows, avg(attendance) AS label_mean FROM done WHERE attendance IS NOT NULL
UNION ALL SELECT 'outcome', count(*), avg(CAST(home_goals > away_goals AS INT)) FROM done WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
UNION ALL SELECT 'fatigue', count(*), avg(fatigue_score) FROM player_sessions WHERE fatigue_score IS NOT NULL
UNION ALL SELECT 'player_value', count(*), avg(market_value_m) FROM players WHERE market_value_m IS NOT NULL
UNION ALL SELECT 'sales', count(*), avg(sales) FROM sales
UNION ALL SELECT 'merchandise', (SELECT count(*) FROM done), (SELECT sum(100 * units / top) FROM units JOIN tops USING (category) WHERE top > 0) / 7 / (SELECT count(*) FROM done)
"""
HOLIDAY_SQL = f"""
WITH {CURRENT} SELECT match_id, CAST(EXISTS (SELECT 1 FROM holidays h WHERE h.city = v.city AND h.holiday_date = CAST(kickoff_at AS DATE)) AS INT) AS is_holiday
FROM cur JOIN venues v USING (venue_id) WHERE status = 'FINISHED' AND attendance IS NOT NULL
"""


def newest(rows):
    return latest_version(rows, "id", "at")


def test_feature_store(spark):
    for name in ("sf0.1", "odd"):
        root = tables(name)
        first = feature_store.feature_store_build(spark, root).toPandas()
        assert_frames_match(first, duck(root, FEATURE_REPORT_SQL), ["table_name"], rtol=1e-7)
        flags = feature_store.read_features(spark, root, "attendance").select("match_id", "is_holiday").toPandas()
        assert_frames_match(flags, duck(root, HOLIDAY_SQL), ["match_id"])
    outcome = feature_store.read_features(spark, root, "outcome")
    assert {"home_absences", "away_absences"} <= set(outcome.columns)
    feature_store.feature_store_build(spark, root)
    again = feature_store.read_features(spark, root, "outcome")
    assert again.exceptAll(outcome).count() == outcome.exceptAll(again).count() == 0

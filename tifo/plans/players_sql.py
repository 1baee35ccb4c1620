"""DuckDB SQL stating what the player load jobs return."""

RECENT_WORKLOAD_SQL = """
SELECT session_id, player_id, minutes AS last_minutes,
       sum(minutes) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::BIGINT AS sum3,
       sum(minutes) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)::BIGINT AS sum10,
       sum((minutes > 0)::INT) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::INT AS apps3,
       sum((minutes > 0)::INT) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)::INT AS apps5,
       (minutes >= 60)::INT AS starter
FROM player_sessions WHERE session_type = 'match'
WINDOW w AS (PARTITION BY player_id ORDER BY session_date, session_id)
"""

LAGGED_FATIGUE_MEANS_SQL = """
WITH l AS (
  SELECT session_id, player_id, fatigue_score,
         avg(fatigue_score) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS mean2,
         avg(fatigue_score) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean5,
         count(*) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM player_sessions WHERE fatigue_score IS NOT NULL
  WINDOW w AS (PARTITION BY player_id ORDER BY recorded_at, session_id))
SELECT session_id, player_id, fatigue_score, mean2, mean5 FROM l WHERE prior >= 5
"""

LATEST_QUALIFYING_SESSION_SQL = """
SELECT player_id, session_id, recorded_at, distance_km, sprints, coalesce(distance_km > 3, false) AS qualified
FROM player_sessions
QUALIFY row_number() OVER (PARTITION BY player_id
                           ORDER BY coalesce(distance_km > 3, false) DESC, recorded_at DESC, session_id DESC) = 1
"""

TEMPORAL_SPLIT_SQL = """
WITH n AS (
  SELECT session_id, player_id,
         row_number() OVER (PARTITION BY player_id ORDER BY recorded_at, session_id) AS rn,
         count(*) OVER (PARTITION BY player_id) AS cnt
  FROM player_sessions WHERE fatigue_score IS NOT NULL)
SELECT session_id, player_id, rn::INT AS row_number,
       CASE WHEN rn <= floor(0.8 * cnt) THEN 'train' ELSE 'test' END AS split
FROM n
"""

FATIGUE_BANDS_SQL = """
SELECT session_id, fatigue_score,
       CASE WHEN fatigue_score < 35 THEN 'optimal' WHEN fatigue_score < 55 THEN 'moderate'
            WHEN fatigue_score < 75 THEN 'high' ELSE 'critical' END AS page_band,
       CASE WHEN fatigue_score < 30 THEN 'fresh' WHEN fatigue_score < 60 THEN 'light'
            WHEN fatigue_score < 85 THEN 'high' ELSE 'critical' END AS script_band,
       fatigue_score > 80 AS alert
FROM player_sessions WHERE fatigue_score IS NOT NULL
"""

FATIGUE_PROXY_SQL = """
WITH cur AS (SELECT * FROM matches
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1)
SELECT s.session_id, c.form_points,
       least(100.0, greatest(0.0, 40 + 2.5 * c.form_points)) AS proxy,
       least(100.0, greatest(0.0, 40 + 2.5 * c.form_points)) > 80 AS critical
FROM player_sessions s JOIN players p USING (player_id) JOIN cur c ON c.match_id = s.match_id
WHERE s.fatigue_score IS NULL AND s.session_type = 'match' AND p.team_id = c.home_team_id
"""

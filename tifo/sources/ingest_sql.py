"""DuckDB SQL stating what the current match table holds."""

MATCH_FEED_UPSERT_SQL = """
WITH cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
v AS (SELECT match_id, count(DISTINCT updated_at)::INT AS versions FROM matches GROUP BY match_id),
n AS (SELECT *, regexp_replace(trim(competition), '\\s+', ' ', 'g') AS comp FROM cur)
SELECT n.match_id, venue_id, home_team_id, away_team_id,
       CASE lower(comp) WHEN 'liga nacional' THEN 'Liga Nacional'
                        WHEN 'champions continental' THEN 'Champions Continental'
                        WHEN 'copa regional' THEN 'Copa Regional' WHEN 'supercopa' THEN 'Supercopa'
                        ELSE comp END AS competition,
       status, kickoff_at, home_goals, away_goals, attendance, avg_ticket_price, updated_at, v.versions
FROM n JOIN v USING (match_id)
"""

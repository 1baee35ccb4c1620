"""DuckDB SQL stating what the feed jobs return, parsing the payloads with
DuckDB's own JSON functions."""

MATCH_SHAPE = ('[{"id": "BIGINT", "utcDate": "VARCHAR", "status": "VARCHAR", "matchday": "INTEGER", '
               '"stage": "VARCHAR", "homeTeam": {"id": "INTEGER", "name": "VARCHAR"}, '
               '"awayTeam": {"id": "INTEGER", "name": "VARCHAR"}, "competition": {"name": "VARCHAR"}, '
               '"score": {"fullTime": {"home": "INTEGER", "away": "INTEGER"}}}]')

ELEMENTS = f"""el AS (
  SELECT doc_id, fetched_at, endpoint, unnest(from_json(json_extract(payload, '$.matches'), '{MATCH_SHAPE}')) AS m
  FROM feed_documents WHERE endpoint IN ('fixtures', 'results') AND json_valid(payload))"""

VIEWS = """v AS (
  SELECT doc_id, fetched_at, m, m.homeTeam.id AS team_id, 1 AS is_home, m.awayTeam.name AS opponent FROM el
  UNION ALL
  SELECT doc_id, fetched_at, m, m.awayTeam.id, 0, m.homeTeam.name FROM el),
tv AS (SELECT * FROM v
       QUALIFY row_number() OVER (PARTITION BY team_id, m.id ORDER BY fetched_at DESC, doc_id DESC) = 1)"""

FIXTURES_FLATTEN_SQL = f"""
WITH {ELEMENTS}, {VIEWS}
SELECT m.id AS match_id, CAST(substr(m.utcDate, 1, 10) AS DATE) AS match_date, substr(m.utcDate, 12, 5) AS kickoff,
       opponent, m.competition.name AS competition, is_home, m.matchday AS matchday, m.stage AS stage,
       m.status AS status
FROM tv WHERE team_id = 1
"""

HOME_FIXTURES_FALLBACK_SQL = f"""
WITH {ELEMENTS}, {VIEWS},
h AS (SELECT team_id, max(is_home) AS any_home FROM tv GROUP BY team_id)
SELECT tv.team_id, m.id AS match_id, is_home, h.any_home = 0 AS fallback
FROM tv JOIN h USING (team_id) WHERE is_home = 1 OR h.any_home = 0
"""

RESULTS_FLATTEN_SQL = f"""
WITH {ELEMENTS},
latest AS (SELECT * FROM el WHERE endpoint = 'results'
           QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY fetched_at DESC, doc_id DESC) = 1),
fin AS (SELECT * FROM latest WHERE m.status = 'FINISHED'),
v AS (SELECT m.homeTeam.id AS team_id, m.id AS match_id, m.utcDate AS utc, m.awayTeam.id AS opponent_id,
             coalesce(m.score.fullTime.home, 0) AS gf, coalesce(m.score.fullTime.away, 0) AS ga FROM fin
      UNION ALL
      SELECT m.awayTeam.id, m.id, m.utcDate, m.homeTeam.id, coalesce(m.score.fullTime.away, 0),
             coalesce(m.score.fullTime.home, 0) FROM fin),
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY CAST(utc AS TIMESTAMPTZ) DESC, match_id DESC)
        AS rank FROM v)
SELECT team_id, rank::INT AS rank, match_id, CAST(substr(utc, 1, 10) AS DATE) AS match_date, opponent_id,
       gf::INT AS goals_for, ga::INT AS goals_against,
       CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS outcome
FROM r WHERE rank <= 5
"""

STANDINGS_SHAPE = ('[{"position": "INTEGER", "team": {"id": "INTEGER", "name": "VARCHAR"}, '
                   '"playedGames": "INTEGER", "won": "INTEGER", "draw": "INTEGER", "lost": "INTEGER", '
                   '"goalsFor": "INTEGER", "goalsAgainst": "INTEGER", "points": "INTEGER"}]')

STANDINGS_FLATTEN_SQL = f"""
WITH latest AS (SELECT * FROM feed_documents WHERE endpoint = 'standings' AND json_valid(payload)
                QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, doc_id DESC) = 1),
t AS (SELECT subject, doc_id,
             unnest(from_json(json_extract(payload, '$.standings[0].table'), '{STANDINGS_SHAPE}')) AS r
      FROM latest)
SELECT subject, doc_id, r.position AS position, r.team.id AS team_id, r.team.name AS team_name,
       r.playedGames AS played, r.won AS won, r.draw AS draw, r.lost AS lost, r.goalsFor AS goals_for,
       r.goalsAgainst AS goals_against, r.points AS points
FROM t
"""

FORECAST_SHAPE = ('[{"date": "VARCHAR", "day": {"avgtemp_c": "DOUBLE", "condition": {"text": "VARCHAR"}, '
                  '"daily_chance_of_rain": "DOUBLE", "maxwind_kph": "DOUBLE", "avghumidity": "DOUBLE"}}]')

WEATHER = f"""f AS (
  SELECT doc_id, fetched_at, json_extract_string(payload, '$.location.name') AS location,
         unnest(from_json(json_extract(payload, '$.forecast.forecastday'), '{FORECAST_SHAPE}')) AS d
  FROM feed_documents WHERE endpoint = 'weather_forecast' AND json_valid(payload)),
rows_ AS (
  SELECT doc_id, fetched_at, location, 'forecast' AS kind, CAST(d.date AS DATE) AS date, d.day.avgtemp_c AS temp_c,
         d.day.condition.text AS condition, CAST(trunc(d.day.daily_chance_of_rain) AS INTEGER) AS rain_pct,
         d.day.maxwind_kph AS wind_kph, CAST(trunc(d.day.avghumidity) AS INTEGER) AS humidity
  FROM f
  UNION ALL
  SELECT doc_id, fetched_at, json_extract_string(payload, '$.location.name'), 'current',
         DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER),
         CAST(json_extract(payload, '$.current.temp_c') AS DOUBLE),
         json_extract_string(payload, '$.current.condition.text'), NULL,
         CAST(json_extract(payload, '$.current.wind_kph') AS DOUBLE),
         CAST(trunc(CAST(json_extract(payload, '$.current.humidity') AS DOUBLE)) AS INTEGER)
  FROM feed_documents WHERE endpoint = 'weather_current' AND json_valid(payload)),
w AS (SELECT * FROM rows_
      QUALIFY row_number() OVER (PARTITION BY location, kind, date ORDER BY fetched_at DESC, doc_id DESC) = 1)"""

WEATHER_FLATTEN_SQL = f"""
WITH {WEATHER}
SELECT location, kind, date, temp_c, condition, rain_pct, wind_kph, humidity, doc_id FROM w
"""

WEATHER_CLASS_SQL = f"""
WITH {WEATHER}
SELECT location, kind, date,
       CASE WHEN coalesce(rain_pct, 20) > 60 THEN 'heavy_rain' WHEN coalesce(rain_pct, 20) > 30 THEN 'rain'
            WHEN coalesce(temp_c, 18) < 5 THEN 'extreme_cold'
            WHEN coalesce(rain_pct, 20) > 10 OR coalesce(contains(condition, 'nub'), false) THEN 'cloudy'
            ELSE 'clear' END AS weather_class
FROM w
"""

TEAM_NAME_MATCH_SQL = f"""
WITH {ELEMENTS},
names AS (SELECT DISTINCT name FROM (SELECT m.homeTeam.name AS name FROM el UNION ALL SELECT m.awayTeam.name FROM el)
          WHERE name IS NOT NULL),
k AS (SELECT name, split_part(trim(replace(replace(replace(replace(replace(replace(replace(replace(replace(
          replace(replace(name, 'Real ', ''), 'Club ', ''), 'Deportivo ', ''), 'Atlético ', ''), 'Sporting ', ''),
          'Unión ', ''), ' CF', ''), ' FC', ''), ' SC', ''), ' Balompié', ''), ' United', '')), ' ', 1) AS key_token
      FROM names),
hit AS (SELECT k.name, k.key_token, min(t.team_id) AS team_id
        FROM k LEFT JOIN teams t ON contains(lower(t.team_name), lower(k.key_token)) GROUP BY ALL)
SELECT hit.name, hit.key_token, hit.team_id, coalesce(t.market_value_m, 200.0) AS market_value_m,
       coalesce(t.league_rank, 10)::INT AS league_rank
FROM hit LEFT JOIN teams t ON t.team_id = hit.team_id
"""

FEED_RECONCILIATION_SQL = f"""
WITH docs AS (
  SELECT doc_id, fetched_at, from_json(json_extract(payload, '$.matches'), '{MATCH_SHAPE}') AS entries
  FROM feed_documents WHERE endpoint = 'results' AND json_valid(payload)),
el AS (SELECT doc_id, fetched_at, unnest(entries) AS m, generate_subscripts(entries, 1) AS place FROM docs),
feed AS (SELECT m, m.id AS match_id FROM el WHERE m.id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY fetched_at DESC, doc_id DESC, place) = 1),
cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
pairs AS (
  SELECT match_id, 'status' AS field, m.status AS feed_value, status AS club_value FROM feed JOIN cur USING (match_id)
  UNION ALL SELECT match_id, 'kickoff', strftime(CAST(left(m.utcDate, 19) AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ'),
                   strftime(CAST(kickoff_at AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ') FROM feed JOIN cur USING (match_id)
  UNION ALL SELECT match_id, 'home_team', m.homeTeam.id::VARCHAR, home_team_id::VARCHAR FROM feed JOIN cur USING (match_id)
  UNION ALL SELECT match_id, 'away_team', m.awayTeam.id::VARCHAR, away_team_id::VARCHAR FROM feed JOIN cur USING (match_id)
  UNION ALL SELECT match_id, 'home_goals', m.score.fullTime.home::VARCHAR, home_goals::VARCHAR FROM feed JOIN cur USING (match_id)
  UNION ALL SELECT match_id, 'away_goals', m.score.fullTime.away::VARCHAR, away_goals::VARCHAR FROM feed JOIN cur USING (match_id))
SELECT * FROM pairs WHERE feed_value IS NOT NULL AND feed_value IS DISTINCT FROM club_value
UNION ALL SELECT match_id, 'match', NULL, NULL FROM feed ANTI JOIN cur USING (match_id)
"""

"""DuckDB SQL stating what the match statistics jobs return, over the tables
registered as views under their names. Used as independent checks."""

CURRENT_MATCHES = """cur AS (
  SELECT * FROM matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1)"""

HOME_RESULT = """CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN NULL
  WHEN home_goals > away_goals THEN 'win' WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END"""

COMPETITION_CLASS = """CASE WHEN competition LIKE '%Champions%' THEN 'Champions'
  WHEN competition LIKE '%Copa%' THEN 'Copa' WHEN competition LIKE '%Super%' THEN 'Super' ELSE 'Liga' END"""

PORTABLE_HASH_42 = "('0x' || substr(md5(CAST(match_id AS VARCHAR) || ':42'), 1, 8))::BIGINT"

TARGET_PROFILE_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT venue_id, count(*)::BIGINT AS n, count(attendance)::BIGINT AS n_attendance,
       min(attendance) AS min_attendance, max(attendance) AS max_attendance,
       avg(attendance) AS mean_attendance, count(DISTINCT {HOME_RESULT})::INT AS results
FROM cur WHERE status = 'FINISHED' GROUP BY venue_id
"""

GROUP_CONTRAST_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT venue_id,
       avg(CASE WHEN stars_available = 1 THEN attendance END) AS mean_with,
       avg(CASE WHEN stars_available = 0 THEN attendance END) AS mean_without,
       avg(CASE WHEN stars_available = 1 THEN attendance END)
         - avg(CASE WHEN stars_available = 0 THEN attendance END) AS diff,
       count(*) FILTER (WHERE stars_available = 1)::BIGINT AS n_with,
       count(*) FILTER (WHERE stars_available = 0)::BIGINT AS n_without
FROM cur WHERE status = 'FINISHED' AND attendance IS NOT NULL GROUP BY venue_id
"""

DISTRIBUTION_SUMMARY_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT venue_id, {COMPETITION_CLASS} AS class, count(*)::BIGINT AS n, min(attendance) AS min,
       quantile_cont(attendance, 0.25) AS q1, quantile_cont(attendance, 0.5) AS median,
       quantile_cont(attendance, 0.75) AS q3, max(attendance) AS max, avg(attendance) AS mean,
       stddev_pop(attendance) AS std_pop
FROM cur WHERE status = 'FINISHED' AND attendance IS NOT NULL GROUP BY 1, 2
"""

COMPETITION_CLASSIFY_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_id, competition, {COMPETITION_CLASS} AS class FROM cur
"""

CALENDAR_SLOT_FEATURES_SQL = f"""
WITH {CURRENT_MATCHES},
p AS (SELECT match_id, DATE '1970-01-01' + CAST(floor(epoch(kickoff_at) / 86400) AS INTEGER) AS d,
             CAST(floor((epoch(kickoff_at) % 86400) / 3600) AS INTEGER) AS h FROM cur)
SELECT match_id,
  ['January','February','March','April','May','June','July','August','September','October',
   'November','December'][month(d)] AS month_name,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(d)] AS weekday_name,
  (SELECT s FROM (VALUES (0, 14, '14:00'), (1, 16, '16:15'), (2, 18, '18:30'), (3, 19, '19:00'),
                         (4, 21, '21:00')) v(i, sh, s)
   ORDER BY abs(p.h - sh), i LIMIT 1) AS slot
FROM p
"""

LABEL_ENCODE_SQL = f"""
WITH {CURRENT_MATCHES},
fin AS (SELECT * FROM cur WHERE status = 'FINISHED'),
vc AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
       FROM (SELECT DISTINCT competition AS v FROM fin WHERE competition IS NOT NULL)),
vs AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
       FROM (SELECT DISTINCT stage AS v FROM fin WHERE stage IS NOT NULL))
SELECT cur.match_id, coalesce(vc.code, -1)::INT AS competition_code, coalesce(vs.code, -1)::INT AS stage_code
FROM cur LEFT JOIN vc ON cur.competition = vc.v LEFT JOIN vs ON cur.stage = vs.v
"""

RANDOM_SPLIT_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_id, CASE WHEN {PORTABLE_HASH_42} % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM cur WHERE status = 'FINISHED'
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {CURRENT_MATCHES},
r AS (SELECT match_id, {HOME_RESULT} AS label, {PORTABLE_HASH_42} AS h FROM cur
      WHERE status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, match_id) AS rn,
             count(*) OVER (PARTITION BY label) AS cnt FROM r)
SELECT match_id, label, CASE WHEN rn <= floor(0.2 * cnt) THEN 'test' ELSE 'train' END AS split FROM k
"""

FORM_CTES = """f AS (SELECT * FROM cur
           WHERE status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
s AS (SELECT match_id, kickoff_at, 'home' AS side, home_team_id AS team_id,
             CASE WHEN home_goals > away_goals THEN 'win' WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END AS r
      FROM f
      UNION ALL
      SELECT match_id, kickoff_at, 'away', away_team_id,
             CASE WHEN away_goals > home_goals THEN 'win' WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END
      FROM f),
w AS (SELECT *,
        sum(CASE WHEN r = 'win' THEN 1 ELSE 0 END) OVER win5 AS wins,
        sum(CASE WHEN r = 'draw' THEN 1 ELSE 0 END) OVER win5 AS draws,
        count(*) OVER win5 AS n
      FROM s
      WINDOW win5 AS (PARTITION BY team_id ORDER BY kickoff_at, match_id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
form AS (SELECT match_id, side, team_id,
                CASE WHEN n > 0 THEN round(wins / n, 2) ELSE 0.6 END AS win_share,
                CASE WHEN n > 0 THEN 3 * wins + draws ELSE 0 END::INT AS points, n::INT AS n_prev
         FROM w)"""

TEAM_RECENT_FORM_SQL = f"""
WITH {CURRENT_MATCHES}, {FORM_CTES}
SELECT * FROM form
"""

FORM_CALL = """calls AS (
  SELECT f.match_id,
         CASE WHEN f.home_goals > f.away_goals THEN 'win' WHEN f.home_goals = f.away_goals THEN 'draw'
              ELSE 'loss' END AS actual,
         CASE WHEN h.win_share > a.win_share THEN 'win' WHEN h.win_share < a.win_share THEN 'loss' ELSE 'draw' END
           AS predicted
  FROM f JOIN form h ON h.match_id = f.match_id AND h.side = 'home'
         JOIN form a ON a.match_id = f.match_id AND a.side = 'away')"""

CONFUSION_MATRIX_SQL = f"""
WITH {CURRENT_MATCHES}, {FORM_CTES}, {FORM_CALL},
grid AS (SELECT a.c AS actual, p.c AS predicted
         FROM (VALUES ('win'), ('draw'), ('loss')) a(c), (VALUES ('win'), ('draw'), ('loss')) p(c))
SELECT g.actual, g.predicted, count(calls.match_id)::BIGINT AS count
FROM grid g LEFT JOIN calls ON calls.actual = g.actual AND calls.predicted = g.predicted
GROUP BY 1, 2
"""

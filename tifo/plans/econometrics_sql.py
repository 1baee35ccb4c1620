"""DuckDB SQL stating what the one-variable econometric jobs return."""

LOGLOG_ELASTICITY_SQL = """
WITH cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
r AS (SELECT venue_id, ln(attendance) AS ly, ln(avg_ticket_price) AS lp FROM cur
      WHERE status = 'FINISHED' AND attendance > 0 AND avg_ticket_price > 0)
SELECT venue_id, CASE WHEN count(*) >= 3 AND var_pop(lp) > 0 THEN covar_pop(ly, lp) / var_pop(lp) END AS elasticity,
       count(*)::BIGINT AS n
FROM r GROUP BY venue_id
"""

TREND_LINES_SQL = """
WITH cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
f AS (SELECT * FROM cur WHERE status = 'FINISHED' AND attendance IS NOT NULL AND avg_ticket_price IS NOT NULL
        AND league_position IS NOT NULL AND importance IS NOT NULL AND kickoff_at IS NOT NULL
        AND temperature_c IS NOT NULL AND stars_available IS NOT NULL AND form_points IS NOT NULL
        AND away_distance_km IS NOT NULL),
l AS (SELECT venue_id, 'avg_ticket_price' AS variable, avg_ticket_price::DOUBLE AS x, attendance::DOUBLE AS y FROM f
      UNION ALL SELECT venue_id, 'form_points', form_points, attendance FROM f
      UNION ALL SELECT venue_id, 'away_distance_km', away_distance_km, attendance FROM f),
g AS (SELECT venue_id, variable, covar_pop(x, y) / var_pop(x) AS slope,
             avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept, min(x) AS lo, max(x) AS hi
      FROM l GROUP BY ALL HAVING var_pop(x) > 0)
SELECT venue_id, variable, i::INT AS i, lo + i * (hi - lo) / 49 AS x, intercept + slope * (lo + i * (hi - lo) / 49)
         AS fitted, slope, intercept
FROM g, (SELECT unnest(range(0, 50)) AS i) s
"""

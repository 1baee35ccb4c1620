"""DuckDB SQL stating what the gate flow jobs return."""

READINGS = """r AS (SELECT DISTINCT * FROM gate_counts),
z AS (SELECT *, replace(lower(trim(zone)), ' ', '_') AS zn FROM r),
cls AS (SELECT reading_id, match_id, venue_id, gate_id,
               CASE WHEN zn IN ('turnstiles', 'security', 'retail', 'vip_catering') THEN zn END AS zone,
               reading_at, minutes_to_kickoff, people, rain_flag, rivalry_level, star_factor,
               CASE WHEN people IS NULL OR people < 0
                         OR zn NOT IN ('turnstiles', 'security', 'retail', 'vip_catering')
                    THEN 'quarantined' ELSE 'clean' END AS status
        FROM z),
clean AS (SELECT *, CAST(-120 + 15 * floor((minutes_to_kickoff + 120) / 15) AS INTEGER) AS slot
          FROM cls WHERE status = 'clean')"""

PANEL = READINGS + """,
cells AS (SELECT match_id, venue_id, gate_id, zone, slot, sum(people) AS people FROM clean GROUP BY ALL),
pm AS (SELECT match_id, venue_id, min(epoch(reading_at) - 60 * minutes_to_kickoff) AS k FROM clean GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY k, match_id) AS rnk FROM pm),
grid AS (SELECT rk.match_id, rk.venue_id, g.gate_id, zz.zone, s.i, CAST(-120 + 15 * s.i AS INTEGER) AS slot, rk.rnk
         FROM rk JOIN venues v ON v.venue_id = rk.venue_id,
              LATERAL (SELECT unnest(range(1, v.gate_count + 1)) AS gate_id) g,
              (VALUES ('turnstiles'), ('security'), ('retail'), ('vip_catering')) zz(zone),
              (SELECT unnest(range(0, 11)) AS i) s),
panel AS (SELECT grid.match_id, grid.venue_id, grid.gate_id::INT AS gate_id, grid.zone, grid.slot,
                 coalesce(cells.people, 0)::BIGINT AS people, coalesce(cells.people, 0) / 15.0 AS "lambda",
                 (grid.i + 11 * (grid.rnk - 1))::INT AS step
          FROM grid LEFT JOIN cells USING (match_id, venue_id, gate_id, zone, slot))"""

SERVICE = """CASE zone WHEN 'security' THEN 0.15 WHEN 'retail' THEN 1.0 WHEN 'vip_catering' THEN 1.5
  WHEN 'turnstiles' THEN 0.06 END"""

# Service minutes in hundredths; staff = people × these / 1500 exactly.
SERVICE_HUNDREDTHS = """CASE zone WHEN 'security' THEN 15 WHEN 'retail' THEN 100 WHEN 'vip_catering' THEN 150
  WHEN 'turnstiles' THEN 6 END"""

GATE_FLOW_PANEL_SQL = f"WITH {PANEL} SELECT * FROM panel"

ARRIVAL_CURVE_SQL = f"""
WITH {PANEL}
SELECT match_id, slot, sum(people)::DOUBLE AS people, 0.88 * sum(people) AS low, 1.12 * sum(people) AS high
FROM panel GROUP BY ALL
"""

GATE_LOAD_SQL = f"""
WITH {PANEL},
g AS (SELECT match_id, gate_id, sum(people)::DOUBLE AS people FROM panel WHERE slot = -30 GROUP BY ALL)
SELECT match_id, gate_id, people,
       CASE WHEN sum(people) OVER (PARTITION BY match_id) <> 0
            THEN people / sum(people) OVER (PARTITION BY match_id) END AS share
FROM g
"""

PEAK_SLOT_SQL = f"""
WITH {PANEL},
c AS (SELECT match_id, slot, sum(people)::DOUBLE AS people FROM panel GROUP BY ALL)
SELECT match_id, slot AS peak_slot, people AS peak_people FROM c
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY people DESC, slot) = 1
"""

ZONE_ONE_HOT_SQL = f"""
WITH {READINGS}
SELECT reading_id, (zone = 'turnstiles')::INT AS zone_turnstiles, (zone = 'security')::INT AS zone_security,
       (zone = 'retail')::INT AS zone_retail, (zone = 'vip_catering')::INT AS zone_vip_catering
FROM clean
"""

ZONE_ROWS = PANEL + f""",
zu AS (SELECT *, "lambda" * {SERVICE} AS staff_pred, people * {SERVICE_HUNDREDTHS} AS units
       FROM panel WHERE slot = -30),
zr AS (SELECT *, CAST((units + 1499) // 1500 AS INTEGER) AS c FROM zu),
zs AS (SELECT *, greatest(1, CAST((units + 1499) // 1500 AS INTEGER)) AS ideal,
              greatest(0.1, c * (1.0 / {SERVICE})) AS cap FROM zr)"""

ZONE_STAFFING_SQL = f"""
WITH {ZONE_ROWS}
SELECT match_id, gate_id, zone, ideal, cap AS capacity, "lambda" / cap AS rho,
       round(CASE WHEN c < ideal THEN 0.8 * "lambda" WHEN c = ideal THEN 1.0 / greatest(0.01, cap - "lambda") END, 1)
         AS wait_min,
       CAST(CASE WHEN "lambda" / cap < 1 THEN floor(2 * "lambda") ELSE floor(4 * "lambda") END AS INTEGER) AS queue
FROM zs
"""

STAFFING_BALANCE_SQL = f"""
WITH {ZONE_ROWS},
b AS (SELECT match_id, CAST(sum(units) // 1500 AS BIGINT) AS required, sum(c)::BIGINT AS rostered
      FROM zs GROUP BY ALL)
SELECT *, CASE WHEN rostered < required THEN 'deficit' WHEN rostered > required + 8 THEN 'waste'
               ELSE 'balanced' END AS status
FROM b
"""

SCENARIO_GRID_SQL = """
WITH cur AS (SELECT * FROM matches
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
sc AS (SELECT c.match_id, v.capacity, coalesce((c.rain_mm > 0)::INT, 0) AS rain_flag,
              (c.importance + coalesce((c.away_distance_km < 400)::INT, 0))::INT AS rivalry_level,
              c.stars_available AS star_factor
       FROM cur c JOIN venues v USING (venue_id) WHERE c.status = 'SCHEDULED')
SELECT match_id, CAST(-120 + 15 * s.i AS INTEGER) AS slot, g.gate_id::INT AS gate_id, z.zone,
       capacity, rain_flag, rivalry_level, star_factor
FROM sc, (SELECT unnest(range(0, 11)) AS i) s, (SELECT unnest(range(1, 7)) AS gate_id) g,
     (VALUES ('turnstiles'), ('security'), ('retail'), ('vip_catering')) z(zone)
"""

GATE_COUNTS_INGEST_SQL = f"""
WITH {READINGS}
SELECT reading_id, match_id, venue_id, gate_id, zone, reading_at, minutes_to_kickoff, people, status FROM cls
"""

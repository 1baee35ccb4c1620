"""DuckDB SQL stating what the matchday jobs return."""

from .crowd_sql import PANEL, READINGS, SERVICE
from .mood_sql import SCORE
from .retail_sql import CLEAN_POS

STAFF = """staffed AS (
  SELECT match_id, gate_id, zone, CASE WHEN staff >= 0 THEN staff END AS staff
  FROM (SELECT * REPLACE (replace(lower(trim(zone)), ' ', '_') AS zone) FROM rosters)
  QUALIFY row_number() OVER (PARTITION BY match_id, gate_id, zone ORDER BY published_at DESC, roster_id DESC) = 1)"""

# The queue after a reading is the running sum of arrivals less service, above its lowest point so far.
GATE_QUEUE_REPLAY_SQL = f"""
WITH {READINGS}, {STAFF},
flow AS (SELECT match_id, gate_id, zone, minutes_to_kickoff AS m, sum(people) AS people FROM clean GROUP BY ALL),
net AS (SELECT *, people - 5 * greatest(0.1, staff / ({SERVICE})::DOUBLE) AS gain
        FROM flow JOIN staffed USING (match_id, gate_id, zone) WHERE staff IS NOT NULL),
total AS (SELECT *, sum(gain) OVER (PARTITION BY match_id, gate_id, zone ORDER BY m) AS s FROM net),
level AS (SELECT *, s - least(0, min(s) OVER (PARTITION BY match_id, gate_id, zone ORDER BY m)) AS raw FROM total),
queues AS (SELECT *, CASE WHEN raw >= 0.001 THEN raw ELSE 0 END AS q FROM level),
tops AS (SELECT *, max(q) OVER (PARTITION BY match_id, gate_id, zone) AS top FROM queues)
SELECT match_id, gate_id, zone, any_value(staff) AS staff, max(q) AS max_queue,
       min(m) FILTER (WHERE top > 0 AND q > top - 0.001) AS max_queue_at,
       coalesce(arg_max(q, m) FILTER (WHERE m < 0), 0) AS queue_at_kickoff,
       5 * count(*) FILTER (WHERE q > 0) AS minutes_queued
FROM tops GROUP BY match_id, gate_id, zone
"""

MATCHDAY_REVIEW_SQL = f"""
WITH {PANEL}, {CLEAN_POS}, {STAFF},
cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
slots AS (SELECT match_id, slot, sum(people)::DOUBLE AS people FROM panel GROUP BY ALL),
peaks AS (SELECT match_id, slot AS peak_slot, people AS peak_people FROM slots
          QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY people DESC, slot) = 1)
SELECT * EXCLUDE (sales), sales, sales / nullif(attendance, 0) AS per_head FROM (
SELECT c.match_id, c.venue_id, c.kickoff_at, c.attendance,
       CASE WHEN c.attendance IS NOT NULL THEN least(100.0, 100.0 * c.attendance / v.capacity) END AS occupancy_pct,
       c.attendance * c.avg_ticket_price AS ticket_revenue,
       (SELECT sum(amount) FROM pos WHERE pos.match_id = c.match_id AND pos.status = 'clean') AS sales,
       peak_slot, peak_people,
       (SELECT avg({SCORE}) FROM face_detections f WHERE f.match_id = c.match_id) AS mood,
       (SELECT sum(staff) FROM staffed s WHERE s.match_id = c.match_id AND s.gate_id BETWEEN 1 AND v.gate_count
          AND s.zone IN ('turnstiles', 'security', 'retail', 'vip_catering')) AS staff,
       (SELECT avg(fatigue_score) FROM player_sessions p WHERE p.match_id = c.match_id AND p.session_type = 'match') AS fatigue
FROM cur c LEFT JOIN venues v USING (venue_id) LEFT JOIN peaks USING (match_id) WHERE c.status = 'FINISHED')
"""

MATCHDAY_PULSE_SQL = f"""
WITH {READINGS}, till AS (
  SELECT DISTINCT t.* FROM pos_transactions t JOIN products p ON upper(trim(t.product_code)) = p.product_code),
events AS (
  SELECT match_id, reading_at AS moment, people, 0.0::DOUBLE AS sales, 0 AS faces, NULL AS score FROM clean
  UNION ALL SELECT match_id, sold_at, 0, coalesce(units * unit_price, 0), 0, NULL FROM till
  UNION ALL SELECT match_id, captured_at, 0, 0, 1, {SCORE} FROM face_detections)
SELECT match_id, time_bucket(INTERVAL 15 MINUTE, moment) AS window_start, sum(people)::BIGINT AS people, sum(sales) AS sales,
       sum(faces)::BIGINT AS faces, avg(score) AS mood
FROM events GROUP BY ALL
"""

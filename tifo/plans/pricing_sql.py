"""DuckDB SQL stating what the occupancy job returns."""

OCCUPANCY_REVENUE_SQL = """
WITH cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
o AS (SELECT c.match_id, least(100.0, 100.0 * c.attendance / v.capacity) AS occupancy_pct,
             c.attendance * c.avg_ticket_price AS ticket_revenue,
             greatest(0, v.capacity - c.attendance)::INT AS free_seats
      FROM cur c JOIN venues v USING (venue_id) WHERE c.attendance IS NOT NULL)
SELECT match_id, occupancy_pct,
       CASE WHEN occupancy_pct < 60 THEN 'low' WHEN occupancy_pct < 80 THEN 'moderate'
            WHEN occupancy_pct < 95 THEN 'high' ELSE 'sold_out' END AS band, ticket_revenue, free_seats
FROM o
"""

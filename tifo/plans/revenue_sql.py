"""DuckDB SQL stating what the revenue series jobs return."""

SERIES = """l AS (SELECT venue_id, lower(trim(source)) AS source, date_trunc('month', period_month)::DATE AS month,
                  amount_eur FROM revenue_ledger),
cells AS (SELECT venue_id, source, month, sum(amount_eur) AS eur, count(*) AS n FROM l
          WHERE month BETWEEN DATE '2021-07-01' AND DATE '2024-06-01' GROUP BY ALL),
months AS (SELECT unnest(range(DATE '2021-07-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS month),
pairs AS (SELECT DISTINCT venue_id, source FROM cells),
full_ AS (SELECT p.venue_id, p.source, m.month, coalesce(c.eur, 0) / 1e6 AS amount_m,
                 coalesce(c.n, 0)::BIGINT AS n_entries
          FROM pairs p CROSS JOIN months m LEFT JOIN cells c USING (venue_id, source, month)),
series AS (SELECT * FROM full_
           UNION ALL
           SELECT venue_id, 'total', month, sum(amount_m), sum(n_entries)::BIGINT FROM full_
           WHERE source IN ('ticketing', 'tv_rights', 'sponsorship', 'merchandise', 'continental') GROUP BY ALL)"""

MONTHLY_REVENUE_SERIES_SQL = f"WITH {SERIES} SELECT * FROM series"

REVENUE_WINDOW_SQL = f"""
WITH {SERIES},
a AS (SELECT venue_id, max(month) AS anchor FROM series GROUP BY venue_id)
SELECT s.venue_id, s.source, s.month, s.amount_m FROM series s JOIN a USING (venue_id)
WHERE s.month BETWEEN a.anchor - INTERVAL 12 MONTH AND a.anchor
"""

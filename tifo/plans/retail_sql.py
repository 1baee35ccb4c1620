"""DuckDB SQL stating what the point-of-sale jobs return."""

CLEAN_POS = """d AS (SELECT DISTINCT * FROM pos_transactions),
pos AS (SELECT d.txn_id, d.match_id, d.venue_id, upper(trim(d.product_code)) AS product_code, p.category,
               d.units, d.unit_price, d.units * d.unit_price AS amount,
               CASE WHEN p.product_code IS NULL THEN 'quarantined' ELSE 'clean' END AS status
        FROM d LEFT JOIN products p ON p.product_code = upper(trim(d.product_code)))"""

POS_INGEST_SQL = f"WITH {CLEAN_POS} SELECT * FROM pos"

RANK_PRODUCTS_SQL = f"""
WITH {CLEAN_POS},
cur AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
cats AS (SELECT * FROM (VALUES (0, 'cold_drink'), (1, 'hot_drink'), (2, 'food'), (3, 'shirts'), (4, 'scarves'),
                               (5, 'rain_ponchos'), (6, 'memorabilia')) v(pos, category)),
u AS (SELECT match_id, category, sum(units) AS units FROM pos WHERE status = 'clean' GROUP BY ALL),
m AS (SELECT c.match_id, cats.pos, cats.category, greatest(coalesce(u.units, 0), 0)::DOUBLE AS demand
      FROM cur c CROSS JOIN cats LEFT JOIN u ON u.match_id = c.match_id AND u.category = cats.category
      WHERE c.status = 'FINISHED')
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY demand DESC, pos)::INT AS rank, category, demand
FROM m
"""

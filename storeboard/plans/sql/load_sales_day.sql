-- The loaded sales fact table: latest delivery per natural key.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
)
SELECT day, shop_id, prod_id, metric_id, revenue, price, cost, units, loaded_at, batch_id FROM cur
WHERE day IS NOT NULL AND shop_id IS NOT NULL AND prod_id IS NOT NULL AND metric_id IS NOT NULL

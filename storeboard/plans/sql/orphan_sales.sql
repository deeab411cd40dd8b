-- Current sales of product ids missing from the catalogue, all scenarios.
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
SELECT prod_id, metric_id, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue,
       MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(DISTINCT shop_id) AS BIGINT) AS n_shops
FROM cur WHERE prod_id NOT IN (SELECT prod_id FROM products WHERE prod_id IS NOT NULL)
GROUP BY prod_id, metric_id

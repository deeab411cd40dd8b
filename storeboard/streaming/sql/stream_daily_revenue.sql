-- Actual revenue and distinct products per shop and day over the current rows.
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
SELECT shop_id, day, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(COUNT(DISTINCT prod_id) AS BIGINT) AS n_products
FROM real GROUP BY shop_id, day

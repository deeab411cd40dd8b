-- Daily revenue per stored category over the trailing fifteen days.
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
SELECT day, prod_cat, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
FROM real JOIN products USING (prod_id)
WHERE day BETWEEN :as_of - 14 AND :as_of
GROUP BY day, prod_cat

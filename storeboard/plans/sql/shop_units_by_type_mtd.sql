-- Daily units per shop and product type, month to date.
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
SELECT shop_id, prod_type, day, CAST(SUM(units) AS BIGINT) AS units
FROM real JOIN products USING (prod_id)
WHERE day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND :as_of
GROUP BY shop_id, prod_type, day

-- Scorecard per shop and product of the Products category over the trailing 31 days.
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
SELECT shop_id, prod_id, prod_name, MAX(day) AS last_day,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM((price - cost) * units) AS DECIMAL(34,2)) AS profit,
       MAX(price) AS unit_price, MAX(cost) AS unit_cost, CAST(SUM(units) AS BIGINT) AS units
FROM real JOIN products USING (prod_id)
WHERE prod_cat = 'Products' AND day BETWEEN :as_of - 30 AND :as_of
GROUP BY shop_id, prod_id, prod_name

-- Revenue, profit and profit share per category and type over the trailing 31 days.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), p AS (
  SELECT prod_cat, prod_type, prod_id, SUM(revenue) AS revenue, SUM((price - cost) * units) AS profit
  FROM real JOIN products USING (prod_id)
  WHERE day BETWEEN :as_of - 30 AND :as_of
  GROUP BY prod_cat, prod_type, prod_id
)
SELECT prod_cat, prod_type, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(34,2)) AS profit,
       CASE WHEN SUM(revenue) <> 0 THEN CAST(SUM(profit) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) END AS margin_share,
       CAST(COUNT(*) AS BIGINT) AS n_products
FROM p GROUP BY prod_cat, prod_type

-- Revenue, units and row count per category, type and calendar month.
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
SELECT prod_cat, prod_type, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(units) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM real JOIN products USING (prod_id)
GROUP BY 1, 2, 3

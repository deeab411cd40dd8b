-- Current sales with duplicate catalogue rows counted under their smallest id.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), kept AS (
  SELECT prod_id, min(prod_id) OVER (PARTITION BY prod_cat, prod_type, prod_name) AS kept_id FROM products
)
SELECT c.day, c.shop_id, COALESCE(k.kept_id, c.prod_id) AS prod_id, c.metric_id,
       CAST(SUM(c.revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(c.units) AS BIGINT) AS units,
       CAST(SUM((c.price - c.cost) * c.units) AS DECIMAL(34,2)) AS profit, count(*) AS n_merged
FROM cur c LEFT JOIN kept k USING (prod_id) GROUP BY ALL

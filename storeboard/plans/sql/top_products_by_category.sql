-- Ten products of highest actual revenue per category over the trailing 31 days.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), per_product AS (
  SELECT prod_id, prod_cat, prod_name, SUM(revenue) AS revenue
  FROM real JOIN products USING (prod_id)
  WHERE day BETWEEN :as_of - 30 AND :as_of
  GROUP BY prod_id, prod_cat, prod_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY prod_cat ORDER BY revenue DESC, prod_id) AS rank
  FROM per_product WHERE revenue IS NOT NULL
)
SELECT prod_cat, CAST(rank AS INTEGER) AS rank, prod_id, prod_name, CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM ranked WHERE rank <= 10

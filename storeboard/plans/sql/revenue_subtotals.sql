-- Actual revenue by channel, country, category and month with every subtotal.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
)
SELECT channel, country_code, prod_cat, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(units) AS BIGINT) AS units, COUNT(DISTINCT shop_id) AS n_shops
FROM cur JOIN scenarios USING (metric_id) JOIN shops USING (shop_id) JOIN products USING (prod_id)
WHERE metric_type = 'real'
GROUP BY CUBE (channel, country_code, prod_cat, CAST(date_trunc('month', day) AS DATE))

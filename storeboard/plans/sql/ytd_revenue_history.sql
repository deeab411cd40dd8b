-- Year-to-date revenue as it stood on every calendar day of the actual data.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), daily AS (
  SELECT day, SUM(revenue) AS rev FROM real GROUP BY day
), cal AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS t FROM daily
)
SELECT t, CAST((SELECT SUM(rev) FROM daily WHERE day BETWEEN t - CAST(dayofyear(t) AS INTEGER) AND t) AS DECIMAL(22,2)) AS revenue
FROM cal

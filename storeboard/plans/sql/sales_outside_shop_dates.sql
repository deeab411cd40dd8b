-- Actual sales dated before a shop opened or after it closed.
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
SELECT shop_id,
       CAST(COUNT(*) FILTER (WHERE day < opened_on) AS BIGINT) AS n_before,
       CAST(COUNT(*) FILTER (WHERE closed_on IS NOT NULL AND day > closed_on) AS BIGINT) AS n_after,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
FROM real JOIN shops USING (shop_id)
WHERE day < opened_on OR (closed_on IS NOT NULL AND day > closed_on)
GROUP BY shop_id

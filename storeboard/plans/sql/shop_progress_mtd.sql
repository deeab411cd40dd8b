-- Actual revenue to date against the whole month's plan, per shop and scenario.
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
SELECT shop_id, metric_id, metric_type, MAX(day) AS last_day,
       CAST(SUM(CASE WHEN (metric_type = 'real' AND day <= :as_of) OR metric_type = 'projected'
                     THEN revenue ELSE 0 END) AS DECIMAL(22,2)) AS revenue
FROM cur JOIN scenarios USING (metric_id)
WHERE day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND last_day(:as_of)
GROUP BY shop_id, metric_id, metric_type

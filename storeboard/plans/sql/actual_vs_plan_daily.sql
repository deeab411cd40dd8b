-- Actual against planned revenue per shop and day, 1 January to the reporting date.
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
SELECT shop_id, day,
       CAST(SUM(CASE WHEN metric_type = 'real' THEN revenue END) AS DECIMAL(22,2)) AS actual,
       CAST(SUM(CASE WHEN metric_type = 'projected' THEN revenue END) AS DECIMAL(22,2)) AS planned
FROM cur JOIN scenarios USING (metric_id)
WHERE metric_type IN ('real', 'projected') AND day BETWEEN make_date(year(:as_of), 1, 1) AND :as_of
GROUP BY shop_id, day

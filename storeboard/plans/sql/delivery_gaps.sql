-- Unbroken runs of days on which an open shop has no actual sales row.
WITH real AS (
  SELECT DISTINCT shop_id, day FROM sales_day JOIN scenarios USING (metric_id) WHERE metric_type = 'real'
), missing AS (
  SELECT shop_id, CAST(d.day AS DATE) AS day
  FROM shops, generate_series((SELECT MIN(day) FROM real), :as_of, INTERVAL 1 DAY) AS d(day)
  WHERE d.day >= opened_on AND (closed_on IS NULL OR d.day <= closed_on)
  EXCEPT SELECT shop_id, day FROM real
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY day) AS INT) AS run FROM missing
)
SELECT shop_id, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INT) AS n_days FROM runs GROUP BY shop_id, run

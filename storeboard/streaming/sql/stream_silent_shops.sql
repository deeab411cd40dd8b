-- The last delivery of each shop before it delivered nothing for more than two days.
WITH delivered AS (
  SELECT DISTINCT shop_id, loaded_at FROM sales_day JOIN scenarios USING (metric_id) WHERE metric_type = 'real'
), following AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY shop_id ORDER BY loaded_at) AS next_delivery, MAX(loaded_at) OVER () AS latest FROM delivered
)
SELECT shop_id, loaded_at AS last_delivery, loaded_at + INTERVAL 48 HOUR AS alert_at FROM following
WHERE latest > loaded_at + INTERVAL 48 HOUR AND (next_delivery IS NULL OR next_delivery > loaded_at + INTERVAL 48 HOUR)

-- Per shop: actual deliveries, late deliveries, the largest delay and the revenue that came late.
WITH d AS (
  SELECT DISTINCT s.* FROM sales_day s JOIN scenarios USING (metric_id) WHERE metric_type = 'real'
), x AS (
  SELECT shop_id, revenue, CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - day AS INTEGER) AS delay FROM d
)
SELECT shop_id, CAST(COUNT(*) AS BIGINT) AS n_deliveries,
       CAST(COUNT(*) FILTER (WHERE delay > 1) AS BIGINT) AS n_late,
       CAST(MAX(delay) AS INTEGER) AS max_delay,
       CAST(SUM(revenue) FILTER (WHERE delay > 1) AS DECIMAL(22,2)) AS late_revenue
FROM x GROUP BY shop_id

-- Actual revenue of each day from the deliveries known at the end of each date of delivery.
WITH real AS (
  SELECT s.*, CAST(s.loaded_at AS DATE) AS loaded_on FROM sales_day s JOIN scenarios USING (metric_id) WHERE metric_type = 'real'
), dates AS (SELECT DISTINCT day, loaded_on AS known_on FROM real),
known AS (
  SELECT d.known_on, r.*, row_number() OVER (
    PARTITION BY d.known_on, r.day, r.shop_id, r.prod_id, r.metric_id
    ORDER BY r.loaded_at DESC, r.batch_id DESC NULLS LAST, r.revenue DESC NULLS LAST) AS rn
  FROM dates d JOIN real r ON r.day = d.day AND r.loaded_on <= d.known_on
)
SELECT day, known_on, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, count(*) AS n_rows
FROM known WHERE rn = 1 GROUP BY day, known_on

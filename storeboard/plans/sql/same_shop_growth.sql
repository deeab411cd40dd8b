-- Revenue of finished months against the year before, over shops open in both.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), months AS (
  SELECT CAST(make_date(year(:as_of), m, 1) AS DATE) AS month FROM range(1, 13) t(m)
), open AS (
  SELECT month, channel, shop_id FROM months, shops
  WHERE last_day(month) <= :as_of AND opened_on <= month - INTERVAL 1 YEAR AND (closed_on IS NULL OR closed_on >= last_day(month))
), sums AS (
  SELECT shop_id, CAST(date_trunc('month', day) AS DATE) AS month, SUM(revenue) AS revenue FROM real GROUP BY ALL
), per AS (
  SELECT o.month, o.channel, count(*) AS n_shops, CAST(SUM(a.revenue) AS DECIMAL(22,2)) AS revenue,
         CAST(SUM(b.revenue) AS DECIMAL(22,2)) AS revenue_before
  FROM open o LEFT JOIN sums a ON a.shop_id = o.shop_id AND a.month = o.month
  LEFT JOIN sums b ON b.shop_id = o.shop_id AND b.month = o.month - INTERVAL 1 YEAR GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF(CAST(revenue_before AS DOUBLE), 0) - 1 AS growth FROM per

-- Per shop: the gap between actual and planned revenue, year to date, as volume, mix and price effects.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), per_product AS (
  SELECT shop_id, prod_id,
         COALESCE(SUM(revenue) FILTER (metric_type = 'real'), 0) AS actual,
         COALESCE(SUM(revenue) FILTER (metric_type = 'projected'), 0) AS planned,
         COALESCE(SUM(units) FILTER (metric_type = 'real'), 0) AS sold,
         COALESCE(SUM(units) FILTER (metric_type = 'projected'), 0) AS to_sell
  FROM cur JOIN scenarios USING (metric_id)
  WHERE metric_type IN ('real', 'projected') AND day BETWEEN date_trunc('year', :as_of) AND :as_of
  GROUP BY ALL
), per_shop AS (
  SELECT shop_id, SUM(actual) AS actual, SUM(planned) AS planned, SUM(sold) AS sold, SUM(to_sell) AS to_sell,
         COALESCE(SUM(CAST(actual AS DOUBLE) - sold * CAST(planned AS DOUBLE) / to_sell) FILTER (to_sell > 0), 0) AS price
  FROM per_product GROUP BY shop_id
), effects AS (
  SELECT *, CASE WHEN to_sell > 0 THEN CAST(planned AS DOUBLE) * (CAST(sold AS DOUBLE) / to_sell - 1) END AS volume FROM per_shop
)
SELECT shop_id, CAST(actual AS DECIMAL(22,2)) AS actual, CAST(planned AS DECIMAL(22,2)) AS planned,
       CAST(actual - planned AS DECIMAL(23,2)) AS gap, volume AS volume_effect,
       CAST(actual - planned AS DOUBLE) - volume - price AS mix_effect,
       CASE WHEN to_sell > 0 THEN price END AS price_effect
FROM effects

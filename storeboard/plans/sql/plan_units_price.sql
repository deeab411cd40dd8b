-- Planned units, unit price and unit cost per product and day.
WITH cal AS (
  SELECT d AS day, y AS year, month(d) AS month, CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week,
         CAST((day(d) - 1) % 7 + 1 AS INTEGER) AS slot
  FROM (SELECT DISTINCT year AS y FROM targets WHERE year IS NOT NULL) ys,
       LATERAL (SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d)
), w AS (SELECT DISTINCT profile, kind, position, weight FROM season_weights),
s AS (SELECT profile, kind, SUM(weight) AS total FROM w GROUP BY profile, kind),
p AS (SELECT DISTINCT profile FROM w),
sh AS (
  SELECT p.profile, c.day, c.year,
    (COALESCE(wm.weight, 0) / NULLIF(sm.total, 0)) * (COALESCE(ww.weight, 0) / NULLIF(sw.total, 0))
      * (COALESCE(wd.weight, 0) / NULLIF(sd.total, 0)) AS share
  FROM p CROSS JOIN cal c
  LEFT JOIN w wm ON wm.profile = p.profile AND wm.kind = 'month' AND wm.position = c.month
  LEFT JOIN w ww ON ww.profile = p.profile AND ww.kind = 'week' AND ww.position = c.week
  LEFT JOIN w wd ON wd.profile = p.profile AND wd.kind = 'slot' AND wd.position = c.slot
  LEFT JOIN s sm ON sm.profile = p.profile AND sm.kind = 'month'
  LEFT JOIN s sw ON sw.profile = p.profile AND sw.kind = 'week'
  LEFT JOIN s sd ON sd.profile = p.profile AND sd.kind = 'slot'
), ct AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, year, measure ORDER BY set_at DESC, target_id DESC) AS rn
    FROM targets) WHERE rn = 1
), dt AS (
  SELECT ct.shop_id, ct.measure, sh.day, ct.target_id, CAST(ct.amount AS DOUBLE) * sh.share AS amount
  FROM ct JOIN sh ON sh.profile = ct.profile AND sh.year = ct.year
), yd AS (
  SELECT CAST(unnest(generate_series(make_date(:year, 1, 1), make_date(:year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day
), r AS (
  SELECT yd.day, COALESCE(SUM(dt.amount), 0.0) AS r
  FROM yd LEFT JOIN dt ON dt.day = yd.day AND dt.measure = 'revenue' GROUP BY yd.day
), tw AS (SELECT SUM(COALESCE(mix_weight, 0.0)) AS total FROM products),
mix AS (
  SELECT r.day, p.prod_id, CASE WHEN tw.total <> 0 THEN r.r * COALESCE(p.mix_weight, 0.0) / tw.total END AS revenue,
         p.list_price, p.list_cost
  FROM r CROSS JOIN products p CROSS JOIN tw
), u AS (
  SELECT day, prod_id, revenue, list_cost,
         CASE WHEN list_price IS NOT NULL AND list_price <> 0 AND revenue IS NOT NULL
              THEN CAST(ceil(round(revenue / CAST(list_price AS DOUBLE), 6)) AS BIGINT) END AS units
  FROM mix
)
SELECT day, prod_id, revenue, units, CASE WHEN units <> 0 THEN revenue / units END AS price, list_cost AS cost FROM u

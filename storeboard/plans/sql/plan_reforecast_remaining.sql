-- What is left of each shop's revenue target re-spread over the rest of the year.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), cal AS (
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
), act AS (
  SELECT shop_id, SUM(revenue) AS actual FROM real
  WHERE day BETWEEN make_date(year(:as_of), 1, 1) AND :as_of GROUP BY shop_id
), rest AS (
  SELECT profile, day, share, SUM(share) OVER (PARTITION BY profile) AS total
  FROM sh WHERE year = year(:as_of) AND day > :as_of
)
SELECT ct.shop_id, rest.day,
       (CAST(ct.amount AS DOUBLE) - COALESCE(CAST(act.actual AS DOUBLE), 0.0)) * CASE WHEN rest.total <> 0 THEN rest.share / rest.total END AS amount
FROM ct LEFT JOIN act ON act.shop_id = ct.shop_id
JOIN rest ON rest.profile = ct.profile
WHERE ct.year = year(:as_of) AND ct.measure = 'revenue'

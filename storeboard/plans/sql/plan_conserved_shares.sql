-- Seasonal day shares rescaled to sum to one per profile and year.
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
)
SELECT profile, day, CASE WHEN SUM(share) OVER (PARTITION BY profile, year) <> 0
                          THEN share / SUM(share) OVER (PARTITION BY profile, year) END AS share_conserved
FROM sh

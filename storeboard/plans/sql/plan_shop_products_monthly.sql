-- A shop's monthly revenue plan split by its product mix of the year before.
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
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), target AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, year, measure ORDER BY set_at DESC, target_id DESC) AS rn
    FROM targets) WHERE rn = 1 AND measure = 'revenue' AND year = :year
), mix AS (
  SELECT shop_id, prod_id, SUM(revenue) AS sold FROM real WHERE year(day) = :year - 1 GROUP BY shop_id, prod_id HAVING SUM(revenue) > 0
), monthly AS (
  SELECT t.shop_id, CAST(date_trunc('month', sh.day) AS DATE) AS month, SUM(CAST(t.amount AS DOUBLE) * sh.share) AS amount
  FROM target t JOIN sh ON sh.profile = t.profile AND sh.year = t.year GROUP BY ALL
), split AS (
  SELECT m.shop_id, m.month, x.prod_id,
         m.amount * CAST(x.sold AS DOUBLE) / CAST(SUM(x.sold) OVER (PARTITION BY m.shop_id, m.month) AS DOUBLE) AS revenue
  FROM monthly m JOIN mix x USING (shop_id)
)
SELECT s.*, CAST(ceil(round(s.revenue / NULLIF(CAST(p.list_price AS DOUBLE), 0), 6)) AS BIGINT) AS units
FROM split s LEFT JOIN products p USING (prod_id)

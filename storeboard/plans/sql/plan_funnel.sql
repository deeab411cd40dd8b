-- Planned daily website funnel per shop from daily visit targets and the stage tree.
WITH RECURSIVE tree(stage, m) AS (
  SELECT stage, rate_pct / 100.0 FROM funnel_stages WHERE parent_stage IS NULL
  UNION ALL
  SELECT f.stage, t.m * f.rate_pct / 100.0 FROM funnel_stages f JOIN tree t ON f.parent_stage = t.stage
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
), vis AS (
  SELECT shop_id, day, amount AS v FROM dt WHERE measure = 'visits'
)
SELECT shop_id, day,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_total' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_total,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_unique' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_unique,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_active' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_active,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_p_carts' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_p_carts,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_p_chkout' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_p_chkout,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_p_sales' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_p_sales,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_q_fill' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_q_fill,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_q_submit' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_q_submit,
       CAST(floor(round(MAX(CASE WHEN stage = 'vis_q_accept' THEN v * m END), 6) + 0.5) AS BIGINT) AS vis_q_accept
FROM vis CROSS JOIN tree
GROUP BY shop_id, day

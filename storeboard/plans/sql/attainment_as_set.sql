-- Per shop and day of the year so far: revenue to date against the target that was in force on each day.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(date_trunc('year', :as_of), :as_of, INTERVAL 1 DAY) AS s(d)
), sums AS (
  SELECT profile, kind, SUM(weight) AS total FROM (SELECT DISTINCT * FROM season_weights) GROUP BY ALL
), parts AS (
  SELECT DISTINCT w.profile, w.kind, w.position, CASE WHEN total <> 0 THEN weight / total END AS part
  FROM season_weights w JOIN sums USING (profile, kind)
), shares AS (
  SELECT day, m.profile, m.part * w.part * s.part AS share
  FROM days JOIN parts m ON m.kind = 'month' AND m.position = month(day)
  JOIN parts w ON w.kind = 'week' AND w.profile = m.profile AND w.position = (day(day) - 1) // 7 + 1
  JOIN parts s ON s.kind = 'slot' AND s.profile = m.profile AND s.position = (day(day) - 1) % 7 + 1
), wanted AS (
  SELECT * FROM targets WHERE year = year(:as_of) AND measure = 'revenue'
), in_force AS (
  SELECT w.shop_id, d.day, t.target_id, t.amount, t.profile
  FROM (SELECT DISTINCT shop_id FROM wanted) w CROSS JOIN days d
  LEFT JOIN wanted t ON t.shop_id = w.shop_id AND t.set_at < d.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY w.shop_id, d.day ORDER BY t.set_at DESC NULLS LAST, t.target_id DESC) = 1
), actual AS (
  SELECT shop_id, day, SUM(revenue) AS actual FROM cur JOIN scenarios USING (metric_id) WHERE metric_type = 'real' GROUP BY ALL
), planned AS (
  SELECT f.shop_id, f.day, f.target_id, CAST(f.amount AS DOUBLE) * s.share AS planned, a.actual
  FROM in_force f LEFT JOIN shares s USING (profile, day) LEFT JOIN actual a ON a.shop_id = f.shop_id AND a.day = f.day
), so_far AS (
  SELECT shop_id, day, target_id, planned,
         COALESCE(SUM(planned) OVER w, 0) AS planned_to_date, CAST(COALESCE(SUM(actual) OVER w, 0) AS DECIMAL(22,2)) AS actual_to_date
  FROM planned WINDOW w AS (PARTITION BY shop_id ORDER BY day)
)
SELECT *, CASE WHEN planned_to_date <> 0 THEN CAST(actual_to_date AS DOUBLE) / planned_to_date END AS attainment FROM so_far

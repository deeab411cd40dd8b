-- Every day of every target year with its month, week of month and day slot.
WITH cal AS (
  SELECT d AS day, y AS year, month(d) AS month, CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week,
         CAST((day(d) - 1) % 7 + 1 AS INTEGER) AS slot
  FROM (SELECT DISTINCT year AS y FROM targets WHERE year IS NOT NULL) ys,
       LATERAL (SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d)
)
SELECT day, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, week, slot FROM cal

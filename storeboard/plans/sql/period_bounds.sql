-- Every reporting period bound for each distinct day of the sales facts.
SELECT DISTINCT day AS t, day - 14 AS trailing14_start, day - 30 AS trailing30_start,
       day - CAST(dayofyear(day) AS INTEGER) AS ytd_start,
       CAST(date_trunc('month', day) AS DATE) AS mtd_start,
       CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE) AS prev_month_start,
       last_day(day) AS month_end
FROM sales_day WHERE day IS NOT NULL

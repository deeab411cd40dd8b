-- Targets set more than once, with first and current amount.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, year, measure ORDER BY set_at, target_id) AS f,
            row_number() OVER (PARTITION BY shop_id, year, measure ORDER BY set_at DESC, target_id DESC) AS c,
            COUNT(*) OVER (PARTITION BY shop_id, year, measure) AS n
  FROM targets
)
SELECT a.shop_id, a.year, a.measure, CAST(a.n AS BIGINT) AS n_versions, a.set_at AS first_set_at, b.set_at AS current_set_at,
       a.amount AS first_amount, b.amount AS current_amount, CAST(b.amount - a.amount AS DECIMAL(17,2)) AS change
FROM r a JOIN r b ON a.shop_id = b.shop_id AND a.year = b.year AND a.measure = b.measure
WHERE a.f = 1 AND b.c = 1 AND a.n >= 2

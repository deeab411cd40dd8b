-- The target revision in force per shop, year and measure.
SELECT shop_id, year, measure, target_id, amount, profile, set_at FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id, year, measure ORDER BY set_at DESC, target_id DESC) AS rn
  FROM targets WHERE shop_id IS NOT NULL AND year IS NOT NULL AND measure IS NOT NULL
) WHERE rn = 1

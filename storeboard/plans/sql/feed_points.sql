-- Records of the five point widgets.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, prod_id, metric_id
      ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST,
               units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM sales_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), scur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, metric_id
      ORDER BY loaded_at DESC, vis_total DESC NULLS LAST, vis_unique DESC NULLS LAST,
               vis_active DESC NULLS LAST, vis_p_carts DESC NULLS LAST, vis_p_chkout DESC NULLS LAST,
               vis_p_sales DESC NULLS LAST, vis_q_fill DESC NULLS LAST, vis_q_submit DESC NULLS LAST,
               vis_q_accept DESC NULLS LAST) AS rn
    FROM wsite_day) WHERE rn = 1
), sreal AS (
  SELECT c.* FROM scur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
), points AS (
  SELECT 1 AS widget_pos, row_number() OVER (ORDER BY day) - 1 AS record_pos, 'main_total_rev_7d' AS key,
         strftime(day, '%Y-%m-%d') AS date, COALESCE(to_json(CAST(SUM(revenue) AS VARCHAR)), 'null') AS value_json
  FROM real WHERE day BETWEEN :as_of - 14 AND :as_of GROUP BY day
  UNION ALL
  SELECT 2, 0, 'bign_total_rev_ytd', strftime(:as_of, '%Y-%m-%d'),
         COALESCE(to_json(CAST(CAST(SUM(revenue) AS DECIMAL(22,2)) AS VARCHAR)), 'null')
  FROM real WHERE day BETWEEN :as_of - CAST(dayofyear(:as_of) AS INTEGER) AND :as_of
  UNION ALL
  SELECT 3, row_number() OVER (ORDER BY day) - 1, 'comp_prod_rev_7d', strftime(day, '%Y-%m-%d'),
         COALESCE(to_json(CAST(SUM(revenue) AS VARCHAR)), 'null')
  FROM real JOIN products USING (prod_id)
  WHERE prod_cat = 'Products' AND day BETWEEN CAST(date_trunc('month', :as_of) - INTERVAL 1 MONTH AS DATE) AND :as_of
  GROUP BY day
  UNION ALL
  SELECT 4, row_number() OVER (ORDER BY day) - 1, 'barc_serv_rev_7d', strftime(day, '%Y-%m-%d'),
         COALESCE(to_json(CAST(SUM(revenue) AS VARCHAR)), 'null')
  FROM real JOIN products USING (prod_id)
  WHERE prod_cat = 'Services' AND day BETWEEN :as_of - 14 AND :as_of GROUP BY day
  UNION ALL
  SELECT 5, row_number() OVER (ORDER BY day) - 1, 'intv_elec_units_mtd', strftime(day, '%Y-%m-%d'),
         COALESCE(to_json(CAST(SUM(units) AS VARCHAR)), 'null')
  FROM real JOIN products USING (prod_id)
  WHERE prod_type = 'Electronics' AND day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND :as_of
  GROUP BY day
)
SELECT CAST(widget_pos AS INTEGER) AS widget_pos, CAST(record_pos AS BIGINT) AS record_pos, key, date, value_json FROM points

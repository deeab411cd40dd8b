-- Progress widget records.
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
), prog AS (
  SELECT metric_id, metric_type, MAX(day) AS last_day,
         CAST(SUM(CASE WHEN (metric_type = 'real' AND day <= :as_of) OR metric_type = 'projected'
                  THEN revenue ELSE 0 END) AS DECIMAL(22,2)) AS revenue
  FROM cur JOIN scenarios USING (metric_id)
  WHERE day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND last_day(:as_of)
  GROUP BY metric_id, metric_type
), progress AS (
  SELECT 10 AS widget_pos, row_number() OVER (ORDER BY metric_id) - 1 AS record_pos,
         CASE WHEN metric_type = 'real' THEN 'prog_tot_rev_mtd' ELSE 'prog_tot_rev_mtd@max_value' END AS key,
         strftime(last_day, '%Y-%m-%d') AS date, COALESCE(to_json(CAST(revenue AS VARCHAR)), 'null') AS value_json
  FROM prog
  UNION ALL
  SELECT 10, COUNT(*), 'prog_tot_rev_mtd@label', COALESCE(strftime(arg_max(last_day, metric_id), '%Y-%m-%d'), ''), '"MTD"'
  FROM prog
)
SELECT CAST(widget_pos AS INTEGER) AS widget_pos, CAST(record_pos AS BIGINT) AS record_pos, key, date, value_json FROM progress

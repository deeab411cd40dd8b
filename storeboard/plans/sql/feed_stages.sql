-- Value and label records of the activity and funnel widgets.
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
), act AS (
  SELECT MAX(day) AS last_day, SUM(vis_total) AS a, SUM(vis_unique) AS b, SUM(vis_active) AS c,
         SUM(vis_p_carts) + SUM(vis_q_fill) AS d
  FROM sreal WHERE day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND :as_of
), fun AS (
  SELECT MAX(day) AS last_day, SUM(vis_p_carts) AS a, SUM(vis_p_chkout) AS b, SUM(vis_p_sales) AS c
  FROM sreal WHERE day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND :as_of
), stages AS (
  SELECT 6 AS widget_pos, 0 AS record_pos, 'pipe_wsite_act_mtd@values' AS key, strftime(last_day, '%Y-%m-%d') AS date,
         CAST(to_json([CAST(a AS VARCHAR), CAST(b AS VARCHAR), CAST(c AS VARCHAR), CAST(d AS VARCHAR)]) AS VARCHAR) AS value_json FROM act
  UNION ALL SELECT 6, 1, 'pipe_wsite_act_mtd@labels', strftime(last_day, '%Y-%m-%d'), '["Visits","Unique","Active","Carts"]' FROM act
  UNION ALL SELECT 7, 0, 'funl_wsite_sales_mtd@values', strftime(last_day, '%Y-%m-%d'), CAST(to_json([CAST(a AS VARCHAR), CAST(b AS VARCHAR), CAST(c AS VARCHAR)]) AS VARCHAR) FROM fun
  UNION ALL SELECT 7, 1, 'funl_wsite_sales_mtd@labels', strftime(last_day, '%Y-%m-%d'), '["Carts","Check-outs","Sales"]' FROM fun
)
SELECT CAST(widget_pos AS INTEGER) AS widget_pos, CAST(record_pos AS BIGINT) AS record_pos, key, date, value_json FROM stages

-- Rows and column-title records of the product scorecard widget.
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
), card AS (
  SELECT prod_id, prod_name, MAX(day) AS last_day, SUM(revenue) AS revenue, SUM((price - cost) * units) AS profit,
         MAX(price) AS unit_price, MAX(cost) AS unit_cost, SUM(units) AS units
  FROM real JOIN products USING (prod_id)
  WHERE prod_cat = 'Products' AND day BETWEEN :as_of - 30 AND :as_of
  GROUP BY prod_id, prod_name
), card_doc AS (
  SELECT COALESCE(CAST(to_json(list([prod_name, CAST(revenue AS VARCHAR), CAST(CAST(profit AS DECIMAL(34,2)) AS VARCHAR),
                   CAST(unit_price AS VARCHAR), CAST(unit_cost AS VARCHAR), CAST(units AS VARCHAR)] ORDER BY prod_id)) AS VARCHAR), '[]') AS rows_json,
         COALESCE(strftime(arg_max(last_day, prod_id), '%Y-%m-%d'), '') AS date
  FROM card
), tab AS (
  SELECT 8 AS widget_pos, 0 AS record_pos, 'tabl_all_metrics_30d@rows' AS key, date, rows_json AS value_json FROM card_doc
  UNION ALL SELECT 8, 1, 'tabl_all_metrics_30d@columns', date, '["Product","Revenue","Profit","Unit Price","Unit Cost","Units Sold"]' FROM card_doc
)
SELECT CAST(widget_pos AS INTEGER) AS widget_pos, CAST(record_pos AS BIGINT) AS record_pos, key, date, value_json FROM tab

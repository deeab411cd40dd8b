-- Value and label lists of the product revenue breakdown widget.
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
), pie AS (
  SELECT prod_id, prod_name, MAX(day) AS last_day, SUM(revenue) AS revenue
  FROM real JOIN products USING (prod_id)
  WHERE day BETWEEN :as_of - 30 AND :as_of
  GROUP BY prod_id, prod_name
), pie_doc AS (
  SELECT COALESCE(CAST(to_json(list(CAST(revenue AS VARCHAR) ORDER BY prod_id)) AS VARCHAR), '[]') AS vals,
         COALESCE(CAST(to_json(list(prod_name ORDER BY prod_id)) AS VARCHAR), '[]') AS labels,
         COALESCE(strftime(arg_max(last_day, prod_id), '%Y-%m-%d'), '') AS date
  FROM pie
), brk AS (
  SELECT 9 AS widget_pos, 0 AS record_pos, 'piec_prod_rev_30d@values' AS key, date, vals AS value_json FROM pie_doc
  UNION ALL SELECT 9, 1, 'piec_prod_rev_30d@labels', date, labels FROM pie_doc
)
SELECT CAST(widget_pos AS INTEGER) AS widget_pos, CAST(record_pos AS BIGINT) AS record_pos, key, date, value_json FROM brk

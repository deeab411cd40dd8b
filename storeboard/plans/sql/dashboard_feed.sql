-- The whole dashboard feed in widget order.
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
), allrec AS (SELECT * FROM points UNION ALL SELECT * FROM stages UNION ALL SELECT * FROM tab UNION ALL SELECT * FROM brk UNION ALL SELECT * FROM progress)
SELECT CAST(widget_pos AS INTEGER) AS widget_pos, CAST(record_pos AS BIGINT) AS record_pos, key, date, value_json FROM allrec

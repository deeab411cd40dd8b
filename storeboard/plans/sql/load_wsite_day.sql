-- The loaded site fact table: latest delivery per natural key.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, shop_id, metric_id
      ORDER BY loaded_at DESC, vis_total DESC NULLS LAST, vis_unique DESC NULLS LAST,
               vis_active DESC NULLS LAST, vis_p_carts DESC NULLS LAST, vis_p_chkout DESC NULLS LAST,
               vis_p_sales DESC NULLS LAST, vis_q_fill DESC NULLS LAST, vis_q_submit DESC NULLS LAST,
               vis_q_accept DESC NULLS LAST) AS rn
    FROM wsite_day) WHERE rn = 1
), real AS (
  SELECT c.* FROM cur c JOIN scenarios s USING (metric_id) WHERE s.metric_type = 'real'
)
SELECT day, shop_id, metric_id, vis_total, vis_unique, vis_active, vis_p_carts, vis_p_chkout, vis_p_sales, vis_q_fill, vis_q_submit, vis_q_accept, loaded_at FROM cur
WHERE day IS NOT NULL AND shop_id IS NOT NULL AND metric_id IS NOT NULL

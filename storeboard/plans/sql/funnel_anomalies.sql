-- Current site rows where a funnel stage exceeds its parent stage.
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
), melted AS (
  UNPIVOT (SELECT day, shop_id, metric_id, vis_total, vis_unique, vis_active, vis_p_carts, vis_p_chkout, vis_p_sales, vis_q_fill, vis_q_submit, vis_q_accept FROM cur)
  ON vis_total, vis_unique, vis_active, vis_p_carts, vis_p_chkout, vis_p_sales, vis_q_fill, vis_q_submit, vis_q_accept
  INTO NAME counter VALUE v
)
SELECT a.day, a.shop_id, a.metric_id, f.stage, f.parent_stage, CAST(a.v AS INTEGER) AS value, CAST(p.v AS INTEGER) AS parent_value
FROM funnel_stages f
JOIN melted a ON a.counter = f.stage
JOIN melted p ON p.counter = f.parent_stage AND p.day = a.day AND p.shop_id = a.shop_id AND p.metric_id = a.metric_id
WHERE f.parent_stage IS NOT NULL AND a.v > p.v

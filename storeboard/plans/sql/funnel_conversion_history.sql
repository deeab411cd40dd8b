-- Monthly actual conversion of each funnel stage per shop, beside the planned rate.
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
), m AS (
  UNPIVOT (SELECT day, shop_id, metric_id, vis_total, vis_unique, vis_active, vis_p_carts, vis_p_chkout, vis_p_sales, vis_q_fill, vis_q_submit, vis_q_accept FROM real)
  ON vis_total, vis_unique, vis_active, vis_p_carts, vis_p_chkout, vis_p_sales, vis_q_fill, vis_q_submit, vis_q_accept INTO NAME counter VALUE v
), pairs AS (
  SELECT a.shop_id, CAST(date_trunc('month', a.day) AS DATE) AS month, f.stage, a.v AS sv, p.v AS pv
  FROM funnel_stages f
  JOIN m a ON a.counter = f.stage
  JOIN m p ON p.counter = f.parent_stage AND p.day = a.day AND p.shop_id = a.shop_id AND p.metric_id = a.metric_id
  WHERE f.parent_stage IS NOT NULL
), grid AS (
  SELECT DISTINCT r.shop_id, CAST(date_trunc('month', r.day) AS DATE) AS month, f.stage, f.rate_pct
  FROM real r, funnel_stages f
  WHERE f.parent_stage IS NOT NULL AND f.stage IN ('vis_total', 'vis_unique', 'vis_active', 'vis_p_carts', 'vis_p_chkout', 'vis_p_sales', 'vis_q_fill', 'vis_q_submit', 'vis_q_accept') AND f.parent_stage IN ('vis_total', 'vis_unique', 'vis_active', 'vis_p_carts', 'vis_p_chkout', 'vis_p_sales', 'vis_q_fill', 'vis_q_submit', 'vis_q_accept')
)
SELECT g.shop_id, g.month, g.stage, CAST(SUM(sv) AS BIGINT) AS stage_sum, CAST(SUM(pv) AS BIGINT) AS parent_sum,
       CASE WHEN SUM(pv) <> 0 THEN CAST(SUM(sv) AS DOUBLE) / CAST(SUM(pv) AS DOUBLE) END AS actual_rate,
       MAX(g.rate_pct) / 100.0 AS planned_rate
FROM grid g LEFT JOIN pairs p ON p.shop_id = g.shop_id AND p.month = g.month AND p.stage = g.stage
GROUP BY g.shop_id, g.month, g.stage

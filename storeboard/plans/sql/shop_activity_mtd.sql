-- Month-to-date website activity totals per shop.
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
SELECT shop_id, MAX(day) AS last_day, CAST(SUM(vis_total) AS BIGINT) AS visits, CAST(SUM(vis_unique) AS BIGINT) AS unique_visitors,
       CAST(SUM(vis_active) AS BIGINT) AS active,
       CAST(SUM(vis_p_carts) + SUM(vis_q_fill) AS BIGINT) AS carts
FROM real WHERE day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND :as_of
GROUP BY shop_id

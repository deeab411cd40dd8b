-- Per shop: actual visits to date against planned visits to date and for the whole month.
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
SELECT shop_id,
       CAST(SUM(CASE WHEN metric_type = 'real' AND day <= :as_of THEN vis_total END) AS BIGINT) AS actual_visits,
       CAST(SUM(CASE WHEN metric_type = 'projected' AND day <= :as_of THEN vis_total END) AS BIGINT) AS planned_to_date,
       CAST(SUM(CASE WHEN metric_type = 'projected' THEN vis_total END) AS BIGINT) AS planned_month
FROM cur JOIN scenarios USING (metric_id)
WHERE metric_type IN ('real', 'projected')
  AND day BETWEEN CAST(date_trunc('month', :as_of) AS DATE) AND last_day(:as_of)
GROUP BY shop_id

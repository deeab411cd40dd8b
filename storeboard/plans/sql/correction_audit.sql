-- Natural keys delivered more than once with different values.
WITH v AS (SELECT DISTINCT * FROM sales_day), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, shop_id, prod_id, metric_id
            ORDER BY loaded_at, batch_id NULLS FIRST, revenue NULLS FIRST, units NULLS FIRST, price NULLS FIRST, cost NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY day, shop_id, prod_id, metric_id
            ORDER BY loaded_at DESC, batch_id DESC NULLS LAST, revenue DESC NULLS LAST, units DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST) AS cur_rn,
         COUNT(*) OVER (PARTITION BY day, shop_id, prod_id, metric_id) AS n_versions
  FROM v
)
SELECT f.day, f.shop_id, f.prod_id, f.metric_id, CAST(f.n_versions AS BIGINT) AS n_versions,
       f.loaded_at AS first_loaded_at, c.loaded_at AS current_loaded_at,
       f.revenue AS first_revenue, c.revenue AS current_revenue, f.units AS first_units, c.units AS current_units,
       CAST(c.revenue - f.revenue AS DECIMAL(13,2)) AS revenue_change
FROM r f JOIN r c ON f.day = c.day AND f.shop_id = c.shop_id AND f.prod_id = c.prod_id AND f.metric_id = c.metric_id
WHERE f.first_rn = 1 AND c.cur_rn = 1 AND f.n_versions >= 2

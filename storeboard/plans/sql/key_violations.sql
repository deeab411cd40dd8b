-- Every key, uniqueness, not-null and length violation before any load.
SELECT table_name, rule, key_text, CAST(n_rows AS BIGINT) AS n_rows FROM (
SELECT 'scenarios' AS table_name, CASE WHEN COUNT(DISTINCT r) > 1 THEN 'primary_key' ELSE 'duplicate_row' END AS rule,
       COALESCE(CAST(metric_id AS VARCHAR), '') AS key_text, COUNT(*) AS n_rows
FROM (SELECT *, scenarios AS r FROM scenarios) t WHERE metric_id IS NOT NULL
GROUP BY metric_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, CASE WHEN COUNT(DISTINCT r) > 1 THEN 'primary_key' ELSE 'duplicate_row' END AS rule,
       COALESCE(CAST(prod_id AS VARCHAR), '') AS key_text, COUNT(*) AS n_rows
FROM (SELECT *, products AS r FROM products) t WHERE prod_id IS NOT NULL
GROUP BY prod_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'sales_day' AS table_name, CASE WHEN COUNT(DISTINCT r) > 1 THEN 'primary_key' ELSE 'duplicate_row' END AS rule,
       COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(prod_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), '') AS key_text, COUNT(*) AS n_rows
FROM (SELECT *, sales_day AS r FROM sales_day) t WHERE day IS NOT NULL AND shop_id IS NOT NULL AND prod_id IS NOT NULL AND metric_id IS NOT NULL
GROUP BY day, shop_id, prod_id, metric_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wsite_day' AS table_name, CASE WHEN COUNT(DISTINCT r) > 1 THEN 'primary_key' ELSE 'duplicate_row' END AS rule,
       COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), '') AS key_text, COUNT(*) AS n_rows
FROM (SELECT *, wsite_day AS r FROM wsite_day) t WHERE day IS NOT NULL AND shop_id IS NOT NULL AND metric_id IS NOT NULL
GROUP BY day, shop_id, metric_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'scenarios', 'not_null:metric_id', COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM scenarios WHERE metric_id IS NULL GROUP BY 3
UNION ALL
SELECT 'scenarios', 'not_null:metric_type', COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM scenarios WHERE metric_type IS NULL GROUP BY 3
UNION ALL
SELECT 'products', 'not_null:prod_id', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE prod_id IS NULL GROUP BY 3
UNION ALL
SELECT 'products', 'not_null:prod_cat', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE prod_cat IS NULL GROUP BY 3
UNION ALL
SELECT 'products', 'not_null:prod_type', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE prod_type IS NULL GROUP BY 3
UNION ALL
SELECT 'products', 'not_null:prod_name', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE prod_name IS NULL GROUP BY 3
UNION ALL
SELECT 'sales_day', 'not_null:day', COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(prod_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM sales_day WHERE day IS NULL GROUP BY 3
UNION ALL
SELECT 'sales_day', 'not_null:shop_id', COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(prod_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM sales_day WHERE shop_id IS NULL GROUP BY 3
UNION ALL
SELECT 'sales_day', 'not_null:prod_id', COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(prod_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM sales_day WHERE prod_id IS NULL GROUP BY 3
UNION ALL
SELECT 'sales_day', 'not_null:metric_id', COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(prod_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM sales_day WHERE metric_id IS NULL GROUP BY 3
UNION ALL
SELECT 'wsite_day', 'not_null:day', COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM wsite_day WHERE day IS NULL GROUP BY 3
UNION ALL
SELECT 'wsite_day', 'not_null:shop_id', COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM wsite_day WHERE shop_id IS NULL GROUP BY 3
UNION ALL
SELECT 'wsite_day', 'not_null:metric_id', COALESCE(strftime(day, '%Y-%m-%d'), '') || '|' || COALESCE(CAST(shop_id AS VARCHAR), '') || '|' || COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM wsite_day WHERE metric_id IS NULL GROUP BY 3
UNION ALL
SELECT 'scenarios', 'length:metric_type', COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM scenarios WHERE length(metric_type) > 32 GROUP BY 3
UNION ALL
SELECT 'scenarios', 'length:metric_desc', COALESCE(CAST(metric_id AS VARCHAR), ''), COUNT(*) FROM scenarios WHERE length(metric_desc) > 256 GROUP BY 3
UNION ALL
SELECT 'products', 'length:prod_cat', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE length(prod_cat) > 32 GROUP BY 3
UNION ALL
SELECT 'products', 'length:prod_type', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE length(prod_type) > 32 GROUP BY 3
UNION ALL
SELECT 'products', 'length:prod_name', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE length(prod_name) > 64 GROUP BY 3
UNION ALL
SELECT 'products', 'length:prod_desc', COALESCE(CAST(prod_id AS VARCHAR), ''), COUNT(*) FROM products WHERE length(prod_desc) > 256 GROUP BY 3
UNION ALL
SELECT 'scenarios', 'unique', COALESCE(CAST(metric_type AS VARCHAR), ''), COUNT(*) FROM scenarios WHERE metric_type IS NOT NULL GROUP BY metric_type HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', 'unique', COALESCE(CAST(prod_cat AS VARCHAR), '') || '|' || COALESCE(CAST(prod_type AS VARCHAR), '') || '|' || COALESCE(CAST(prod_name AS VARCHAR), ''), COUNT(*) FROM products WHERE prod_cat IS NOT NULL AND prod_type IS NOT NULL AND prod_name IS NOT NULL GROUP BY prod_cat, prod_type, prod_name HAVING COUNT(*) > 1
)

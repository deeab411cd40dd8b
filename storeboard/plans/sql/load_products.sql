-- Catalogue rows that break no key, uniqueness, not-null or length rule.
WITH r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY prod_id) AS n_id,
         MIN(prod_id) OVER (PARTITION BY prod_cat, prod_type, prod_name) AS first_id
  FROM products
)
SELECT prod_id, prod_cat, prod_type, prod_name, prod_desc, list_price, list_cost, mix_weight FROM r
WHERE prod_id IS NOT NULL AND n_id = 1
  AND prod_cat IS NOT NULL AND prod_type IS NOT NULL AND prod_name IS NOT NULL
  AND length(prod_cat) <= 32 AND length(prod_type) <= 32 AND length(prod_name) <= 64
  AND (prod_desc IS NULL OR length(prod_desc) <= 256)
  AND prod_id = first_id

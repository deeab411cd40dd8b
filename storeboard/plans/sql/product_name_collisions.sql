-- Catalogue rows naming the same product once case and surrounding blanks are ignored.
WITH n AS (
  SELECT prod_id, prod_cat, prod_type, prod_name,
         lower(regexp_replace(prod_cat, '^\s+|\s+$', '', 'g')) AS norm_cat,
         lower(regexp_replace(prod_type, '^\s+|\s+$', '', 'g')) AS norm_type,
         lower(regexp_replace(prod_name, '^\s+|\s+$', '', 'g')) AS norm_name
  FROM products WHERE prod_cat IS NOT NULL AND prod_type IS NOT NULL AND prod_name IS NOT NULL
)
SELECT norm_cat, norm_type, norm_name, CAST(COUNT(*) AS BIGINT) AS n_products, MIN(prod_id) AS first_prod_id,
       CAST(COUNT(DISTINCT (prod_cat, prod_type, prod_name)) AS BIGINT) AS n_spellings
FROM n GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2

-- All products after the delivered ones have been merged in.
-- uses: screened_products
WITH accepted AS (SELECT * EXCLUDE (outcome) FROM screened_products WHERE outcome = 'loaded')
SELECT a.*,
       CASE WHEN s.product_id IS NULL THEN 'inserted' WHEN to_json(a) = to_json(s) THEN 'unchanged'
            ELSE 'updated' END AS action,
       nullif(s.current_price, a.current_price) AS old_price
FROM accepted a LEFT JOIN shop_product s ON s.product_id = a.product_id
UNION ALL
SELECT *, 'kept', NULL FROM shop_product ANTI JOIN accepted USING (product_id)

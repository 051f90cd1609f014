-- Cleaned products with their outcome in a full load.
-- uses: clean_products
SELECT *, CASE WHEN product_id IS NULL THEN 'bad_id'
               WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'duplicate_key'
               ELSE 'loaded' END AS outcome
FROM clean_products

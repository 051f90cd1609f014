-- Keys that several cleaned rows of a delivery hold.
-- uses: clean_cities, clean_customers, clean_products, clean_orders
WITH keyed (table_name, key_value, content) AS (
  SELECT 'city', zip::BIGINT, to_json(r) FROM clean_cities r
  UNION ALL SELECT 'customer', customer_id, to_json(r) FROM clean_customers r
  UNION ALL SELECT 'product', product_id, to_json(r) FROM clean_products r
  UNION ALL SELECT 'order', order_id, to_json(r) FROM clean_orders r
)
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_versions
FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1

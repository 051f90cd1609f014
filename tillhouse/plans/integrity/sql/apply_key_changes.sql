-- The key and one detail of every row once the feed's deletes, and then its key changes, are carried out.
-- uses: delete_cascade, uncontested_key_moves
WITH remaining AS (
  SELECT replace(table_name, 'city', 'zip') AS kind, row_key FROM delete_cascade
), moves AS (
  FROM uncontested_key_moves u
  WHERE EXISTS (FROM remaining r WHERE r.kind = u.kind AND row_key = old_key::VARCHAR)
    AND NOT EXISTS (FROM remaining r WHERE r.kind = u.kind AND row_key = new_key::VARCHAR)
), cities AS (
  SELECT coalesce(new_key, zip::BIGINT) AS zip, city_name
  FROM shop_city LEFT JOIN moves ON kind = 'zip' AND old_key = zip
  WHERE zip::VARCHAR IN (SELECT row_key FROM remaining WHERE kind = 'zip')
), people AS (
  SELECT coalesce(c.new_key, customer_id) AS customer_id, coalesce(z.new_key, zip::BIGINT) AS zip, first_name, last_name
  FROM shop_customer
  LEFT JOIN moves c ON c.kind = 'customer' AND c.old_key = customer_id
  LEFT JOIN moves z ON z.kind = 'zip' AND z.old_key = zip
  WHERE customer_id::VARCHAR IN (SELECT row_key FROM remaining WHERE kind = 'customer')
), goods AS (
  SELECT coalesce(new_key, product_id) AS product_id, product_name
  FROM shop_product LEFT JOIN moves ON kind = 'product' AND old_key = product_id
  WHERE product_id::VARCHAR IN (SELECT row_key FROM remaining WHERE kind = 'product')
), placed AS (
  SELECT coalesce(o.new_key, order_id) AS order_id, coalesce(c.new_key, customer_id) AS customer_id
  FROM shop_order
  LEFT JOIN moves o ON o.kind = 'order' AND o.old_key = order_id
  LEFT JOIN moves c ON c.kind = 'customer' AND c.old_key = customer_id
  WHERE order_id::VARCHAR IN (SELECT row_key FROM remaining WHERE kind = 'order')
), items AS (
  SELECT coalesce(o.new_key, order_id) AS order_id, coalesce(p.new_key, product_id) AS product_id, quantity
  FROM shop_orderline
  LEFT JOIN moves o ON o.kind = 'order' AND o.old_key = order_id
  LEFT JOIN moves p ON p.kind = 'product' AND p.old_key = product_id
  WHERE order_id || ':' || product_id IN (SELECT row_key FROM remaining WHERE kind = 'orderline')
), buyers AS (
  SELECT DISTINCT product_id, customer_id, customer_id || ' ' || first_name || ' ' || last_name AS buyer
  FROM items JOIN placed USING (order_id) JOIN people USING (customer_id)
)
SELECT 'city' AS table_name, zip::VARCHAR AS row_key, city_name AS detail FROM cities
UNION ALL SELECT 'customer', customer_id::VARCHAR, zip::VARCHAR FROM people
UNION ALL SELECT 'product', product_id::VARCHAR, product_name FROM goods
UNION ALL SELECT 'order', order_id::VARCHAR, customer_id::VARCHAR FROM placed
UNION ALL SELECT 'orderline', order_id || ':' || product_id, quantity::VARCHAR FROM items
UNION ALL
SELECT 'price_history', history_id::VARCHAR, coalesce(new_key, product_id)::VARCHAR
FROM price_history LEFT JOIN moves ON kind = 'product' AND old_key = product_id
WHERE history_id::VARCHAR IN (SELECT row_key FROM remaining WHERE kind = 'price_history')
UNION ALL
SELECT 'product_buyers', product_id::VARCHAR, coalesce(string_agg(buyer, ', ' ORDER BY customer_id), '')
FROM goods LEFT JOIN buyers USING (product_id) GROUP BY product_id

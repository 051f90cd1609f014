-- Customers, orders and buyers once each group of linked customers is folded into its first.
WITH RECURSIVE traits AS (
  SELECT customer_id, [lower(trim(email, ' '))] AS trait FROM shop_customer
  WHERE lower(trim(email, ' ')) NOT IN ('', 'none@till.example')
  UNION ALL
  SELECT customer_id,
         [lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), lower(trim(address1, ' ')), zip::VARCHAR]
  FROM shop_customer WHERE trim(last_name, ' ') <> '' AND trim(address1, ' ') <> ''
), reached (customer_id, other_id) AS (
  SELECT customer_id, customer_id FROM shop_customer
  UNION
  SELECT reached.customer_id, theirs.customer_id
  FROM reached JOIN traits own ON own.customer_id = other_id JOIN traits theirs ON theirs.trait = own.trait
), heirs AS (
  SELECT customer_id, min(other_id) AS heir_id FROM reached GROUP BY customer_id
), placed AS (
  SELECT order_id, coalesce(heir_id, customer_id) AS customer_id FROM shop_order LEFT JOIN heirs USING (customer_id)
), buyers AS (
  SELECT DISTINCT product_id, customer_id, customer_id || ' ' || first_name || ' ' || last_name AS buyer
  FROM shop_orderline JOIN placed USING (order_id) JOIN shop_customer USING (customer_id)
)
SELECT 'customer' AS table_name, heir_id AS row_id, string_agg(customer_id::VARCHAR, ',' ORDER BY customer_id) AS detail
FROM heirs GROUP BY heir_id
UNION ALL SELECT 'order', order_id, customer_id::VARCHAR FROM placed
UNION ALL
SELECT 'product_buyers', product_id, coalesce(string_agg(buyer, ', ' ORDER BY customer_id), '')
FROM shop_product LEFT JOIN buyers USING (product_id) GROUP BY product_id

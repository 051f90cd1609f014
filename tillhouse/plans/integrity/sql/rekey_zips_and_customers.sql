-- Each customer after zips and customer ids have been changed.
-- uses: accepted_key_moves
WITH cities AS (
  SELECT coalesce(new_key, zip) AS zip, city_name
  FROM shop_city LEFT JOIN accepted_key_moves ON kind = 'zip' AND old_key = zip
), order_counts AS (
  SELECT coalesce(new_key, customer_id) AS customer_id, count(*) AS n
  FROM shop_order LEFT JOIN accepted_key_moves ON kind = 'customer' AND old_key = customer_id
  GROUP BY 1
), moved AS (
  SELECT s.customer_id AS old_customer_id, coalesce(c.new_key, s.customer_id) AS customer_id,
         coalesce(z.new_key, s.zip) AS zip
  FROM shop_customer s
  LEFT JOIN accepted_key_moves c ON c.kind = 'customer' AND c.old_key = s.customer_id
  LEFT JOIN accepted_key_moves z ON z.kind = 'zip' AND z.old_key = s.zip
)
SELECT old_customer_id, customer_id, zip::DECIMAL(5, 0) AS zip, city_name, coalesce(n, 0) AS n_orders
FROM moved LEFT JOIN cities USING (zip) LEFT JOIN order_counts USING (customer_id)

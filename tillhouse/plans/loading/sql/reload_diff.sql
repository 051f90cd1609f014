-- Per table, the keys that a full load would add, remove, change or leave the same.
-- uses: screened_cities, screened_customers, screened_products, screened_orders, screened_lines
WITH sides (table_name, outcome, row_key, row_values) AS (
  SELECT 'city', outcome, [zip::BIGINT], json_array(city_name, state_code)
  FROM (FROM screened_cities UNION ALL BY NAME FROM shop_city)
  UNION ALL
  SELECT 'customer', outcome, [customer_id],
         json_array(first_name, last_name, email, address1, address2, phone, birthdate, zip)
  FROM (FROM screened_customers UNION ALL BY NAME FROM shop_customer)
  UNION ALL
  SELECT 'product', outcome, [product_id], json_array(product_name, current_price, available_quantity)
  FROM (FROM screened_products UNION ALL BY NAME FROM shop_product)
  UNION ALL
  SELECT 'order', outcome, [order_id], json_array(date_placed, date_shipped, customer_id)
  FROM (FROM screened_orders UNION ALL BY NAME FROM shop_order)
  UNION ALL
  SELECT 'orderline', outcome, [order_id, product_id], json_array(quantity)
  FROM (FROM screened_lines UNION ALL BY NAME FROM shop_orderline)
), by_key AS (
  SELECT table_name, row_key, max(row_values::VARCHAR) FILTER (outcome IS NULL) AS was,
         max(row_values::VARCHAR) FILTER (outcome = 'loaded') AS becomes
  FROM sides GROUP BY ALL
)
SELECT table_name, count(becomes) FILTER (was IS NULL) AS n_added, count(was) FILTER (becomes IS NULL) AS n_removed,
       count(*) FILTER (was <> becomes) AS n_changed, count(*) FILTER (was = becomes) AS n_same
FROM (SELECT unnest(['city', 'customer', 'product', 'order', 'orderline']) AS table_name)
LEFT JOIN by_key USING (table_name)
GROUP BY ALL

-- The key of every row that remains once the delete requests have been carried out.
-- uses: price_history
WITH asked AS (SELECT * FROM key_changes WHERE op = 'D'),
gone_cities AS (FROM asked ANTI JOIN shop_customer USING (zip)),
gone_customers AS (FROM asked ANTI JOIN shop_order USING (customer_id)),
gone_products AS (FROM asked ANTI JOIN shop_orderline USING (product_id)),
gone_orders AS (FROM asked SEMI JOIN shop_order USING (order_id))
SELECT 'city' AS table_name, zip::VARCHAR AS row_key FROM shop_city ANTI JOIN gone_cities USING (zip)
UNION ALL SELECT 'customer', customer_id::VARCHAR FROM shop_customer ANTI JOIN gone_customers USING (customer_id)
UNION ALL SELECT 'product', product_id::VARCHAR FROM shop_product ANTI JOIN gone_products USING (product_id)
UNION ALL SELECT 'order', order_id::VARCHAR FROM shop_order ANTI JOIN gone_orders USING (order_id)
UNION ALL SELECT 'orderline', order_id || ':' || product_id FROM shop_orderline ANTI JOIN gone_orders USING (order_id)
UNION ALL SELECT 'price_history', history_id::VARCHAR FROM price_history ANTI JOIN gone_products USING (product_id)

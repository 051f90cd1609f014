-- Requested deletes of stored keys that still have children.
WITH asked AS (SELECT * FROM key_changes WHERE op = 'D')
SELECT 'city' AS table_name, zip::BIGINT AS key_value, 'customer' AS child_table, count(*) AS child_rows
FROM shop_customer SEMI JOIN shop_city USING (zip) SEMI JOIN asked USING (zip) GROUP BY zip
UNION ALL
SELECT 'customer', customer_id, 'order', count(*)
FROM shop_order SEMI JOIN shop_customer USING (customer_id) SEMI JOIN asked USING (customer_id) GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, 'orderline', count(*)
FROM shop_orderline SEMI JOIN shop_product USING (product_id) SEMI JOIN asked USING (product_id) GROUP BY product_id

-- Deletes, and inserts with a quantity for a stored order and product.
SELECT DISTINCT * FROM orderline_changes
WHERE op = 'D' OR (op = 'I' AND quantity IS NOT NULL
                   AND order_id IN (SELECT order_id FROM shop_order)
                   AND product_id IN (SELECT product_id FROM shop_product))

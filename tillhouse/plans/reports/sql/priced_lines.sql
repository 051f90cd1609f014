-- Lines of stored products, at current prices.
SELECT order_id, product_id, product_name, current_price, quantity,
       (quantity * current_price)::DECIMAL(28, 2) AS line_total
FROM shop_orderline JOIN shop_product USING (product_id)

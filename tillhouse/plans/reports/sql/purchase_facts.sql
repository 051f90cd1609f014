-- Lines whose order, customer and product are all stored.
-- uses: purchases
SELECT order_id, product_id, date_placed, date_shipped, customer_id, customer_name, product_name, current_price,
       quantity, (quantity * current_price)::DECIMAL(28, 2) AS line_total
FROM purchases JOIN shop_product USING (product_id)

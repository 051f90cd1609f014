-- Purchases of stored products, summed per product and buyer.
-- uses: purchases
SELECT product_id, customer_id, customer_name, count(DISTINCT order_id) AS n_orders, sum(quantity)::BIGINT AS units,
       min(date_placed) AS first_date, max(date_placed) AS last_date
FROM purchases SEMI JOIN shop_product USING (product_id)
GROUP BY ALL

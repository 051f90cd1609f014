-- Orders, units and revenue of every product.
SELECT product_id, count(DISTINCT order_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
       (total_units_sold * current_price)::DECIMAL(28, 2) AS total_revenue
FROM shop_product LEFT JOIN shop_orderline USING (product_id)
GROUP BY product_id, current_price

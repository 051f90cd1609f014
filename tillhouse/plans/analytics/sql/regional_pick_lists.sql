-- What unshipped orders need, per state and product.
-- uses: orders_in_states, priced_lines
SELECT state_code, product_id, product_name, count(DISTINCT order_id) AS n_orders, sum(quantity)::BIGINT AS units,
       min(date_placed) AS oldest_date
FROM orders_in_states JOIN priced_lines USING (order_id) WHERE date_shipped IS NULL GROUP BY ALL

-- The ten highest-earning products of each state.
-- uses: orders_in_states, priced_lines
SELECT state_code,
       row_number() OVER (PARTITION BY state_code ORDER BY sum(line_total) DESC, product_id)::INTEGER AS rank_no,
       product_id, product_name, sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 2) AS revenue
FROM orders_in_states JOIN priced_lines USING (order_id)
GROUP BY state_code, product_id, product_name
QUALIFY rank_no <= 10

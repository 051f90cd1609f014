-- The total of each stored order that has a line of a stored product.
-- uses: priced_lines
SELECT order_id, customer_id, sum(line_total)::DECIMAL(28, 2) AS order_total, date_placed, date_shipped
FROM shop_order JOIN priced_lines USING (order_id)
GROUP BY ALL

-- Monthly revenue per product at the price of the order day and at the stored price.
-- uses: price_intervals, priced_lines
SELECT product_id, date_trunc('month', date_placed)::DATE AS order_month, sum(quantity)::BIGINT AS units,
       sum(quantity * price)::DECIMAL(28, 2) AS revenue_then, sum(line_total)::DECIMAL(28, 2) AS revenue_stored
FROM priced_lines JOIN shop_order USING (order_id) JOIN price_intervals USING (product_id)
WHERE date_placed IS NOT NULL AND coalesce(valid_from <= date_placed, true) AND coalesce(date_placed < valid_to, true)
GROUP BY ALL

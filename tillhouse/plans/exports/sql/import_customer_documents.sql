-- The items of cust.json as flat rows.
-- uses: mailing_labels, order_totals, priced_lines
SELECT customer_id, dense_rank() OVER (PARTITION BY customer_id ORDER BY order_id)::INTEGER AS order_no, product_id,
       order_total, date_placed AS order_date, date_shipped AS shipping_date, quantity, product_name
FROM order_totals SEMI JOIN mailing_labels USING (customer_id) JOIN priced_lines USING (order_id)

-- Unshipped orders with their label and waiting time.
-- uses: mailing_labels
SELECT order_id, date_placed, ((SELECT max(date_placed) FROM shop_order) - date_placed)::INTEGER AS days_waiting,
       customer_id, customer_name, line_1, line_2
FROM shop_order JOIN mailing_labels USING (customer_id)
WHERE date_shipped IS NULL

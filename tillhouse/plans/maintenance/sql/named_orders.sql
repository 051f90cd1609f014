-- Stored orders of stored customers, with the customer's name.
SELECT order_id, customer_id, first_name || ' ' || last_name AS customer_name
FROM shop_order JOIN shop_customer USING (customer_id)

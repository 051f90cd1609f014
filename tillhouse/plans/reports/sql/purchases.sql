-- Lines whose order and customer are stored.
SELECT order_id, product_id, quantity, date_placed, date_shipped, customer_id,
       first_name || ' ' || last_name AS customer_name
FROM shop_orderline JOIN shop_order USING (order_id) JOIN shop_customer USING (customer_id)

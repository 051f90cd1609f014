-- Orders whose customer and city are stored, with their state.
SELECT shop_order.*, state_code FROM shop_order JOIN shop_customer USING (customer_id) JOIN shop_city USING (zip)

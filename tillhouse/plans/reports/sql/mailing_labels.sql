-- A name and two address lines per customer with a stored city.
SELECT customer_id, first_name || ' ' || last_name AS customer_name,
       address1 || if(regexp_matches(address2, '[^ ]'), ' #' || address2, '') AS line_1,
       printf('%s, %s   %05d', city_name, state_code, zip::INTEGER) AS line_2
FROM shop_customer JOIN shop_city USING (zip)

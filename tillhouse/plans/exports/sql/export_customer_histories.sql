-- The line of cust.json for each customer.
-- uses: mailing_labels, order_entries
SELECT customer_id,
       printf('{"CustomerID":%d,"customer_name":%s,"printed_address_1":%s,"printed_address_2":%s,"orders":[%s]}',
              customer_id, to_json(customer_name), to_json(line_1), to_json(line_2),
              coalesce(string_agg(entry, ',' ORDER BY order_id), '')) AS doc
FROM mailing_labels LEFT JOIN order_entries USING (customer_id)
GROUP BY customer_id, customer_name, line_1, line_2

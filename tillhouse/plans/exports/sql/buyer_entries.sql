-- Each buyer of a product as a JSON object.
-- uses: product_customers
SELECT product_id, customer_id,
       printf('{"CustomerID":%d,"CustomerName":%s}', customer_id, to_json(customer_name)) AS entry
FROM product_customers

-- Each order with its items as a JSON object.
-- uses: priced_lines
SELECT customer_id, order_id,
       printf('{"Order Total":%s,"Order Date":%s,"Shipping Date":%s,"Items":%s}',
              sum(line_total)::VARCHAR, coalesce(to_json(date_placed), 'null'), coalesce(to_json(date_shipped), 'null'),
              to_json(list({ProductID: product_id, Quantity: quantity, ProductName: product_name} ORDER BY product_id))
       ) AS entry
FROM shop_order JOIN priced_lines USING (order_id)
GROUP BY customer_id, order_id, date_placed, date_shipped

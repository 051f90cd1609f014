-- The line of custom1.json for each unshipped order, and its place in the file.
-- uses: pending_orders, priced_lines
SELECT order_id, row_number() OVER (ORDER BY date_placed NULLS FIRST, order_id) AS line_no,
       to_json({
         OrderID: order_id,
         OrderDate: date_placed,
         ShipTo: {CustomerID: customer_id, CustomerName: customer_name, address_line_1: line_1, address_line_2: line_2},
         pull_list: coalesce((
           SELECT list({ProductID: product_id, ProductName: product_name, Quantity: quantity} ORDER BY product_id)
           FROM priced_lines l WHERE l.order_id = pending_orders.order_id), [])
       })::VARCHAR AS doc
FROM pending_orders

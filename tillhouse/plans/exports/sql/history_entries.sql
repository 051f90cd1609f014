-- Each purchase as a JSON object.
-- uses: purchases
SELECT product_id, order_id,
       to_json({OrderID: order_id, OrderDate: date_placed, ShippingDate: date_shipped, QuantityOrdered: quantity,
                CustomerID: customer_id, CustomerName: customer_name})::VARCHAR AS entry
FROM purchases

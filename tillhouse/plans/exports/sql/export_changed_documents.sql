-- The catalog lines that differ once both feeds have been applied.
-- uses: apply_price_updates, buyers_after_changes, buyer_changes, export_product_catalog
WITH lists AS (
  SELECT product_id,
         to_json(list({CustomerID: customer_id, CustomerName: customer_name} ORDER BY customer_id)) AS buyers
  FROM buyers_after_changes GROUP BY product_id
), documents AS (
  SELECT product_id, n.current_price <> s.current_price AS price_changed,
         product_id IN (SELECT product_id FROM buyer_changes) AS buyers_changed,
         printf('{"ProductID":%d,"currentPrice":%s,"productName":%s,"customers":%s}',
                product_id, n.current_price::VARCHAR, to_json(n.product_name), coalesce(buyers, '[]')) AS doc
  FROM apply_price_updates n JOIN shop_product s USING (product_id) LEFT JOIN lists USING (product_id)
)
SELECT * FROM documents ANTI JOIN export_product_catalog USING (product_id, doc)

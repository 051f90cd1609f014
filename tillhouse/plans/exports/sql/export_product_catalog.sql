-- The line of prod.json for each product.
-- uses: buyer_entries
SELECT product_id,
       printf('{"ProductID":%d,"currentPrice":%s,"productName":%s,"customers":[%s]}',
              product_id, current_price::VARCHAR, to_json(product_name),
              coalesce(string_agg(entry, ',' ORDER BY customer_id), '')) AS doc
FROM shop_product LEFT JOIN buyer_entries USING (product_id)
GROUP BY product_id, current_price, product_name

-- Values that delivered rows and price updates point to in vain.
-- uses: clean_cities, clean_customers, clean_products, clean_orders, rollup_orderlines
WITH dangling (foreign_key, missing_key) AS (
  SELECT 'customer_city', zip::BIGINT FROM clean_customers ANTI JOIN clean_cities USING (zip)
  UNION ALL SELECT 'order_customer', customer_id FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
  UNION ALL SELECT 'orderline_order', order_id FROM rollup_orderlines ANTI JOIN clean_orders USING (order_id)
  UNION ALL SELECT 'orderline_product', product_id FROM rollup_orderlines ANTI JOIN clean_products USING (product_id)
  UNION ALL
  SELECT 'price_product', product_id
  FROM (SELECT DISTINCT * FROM price_updates) ANTI JOIN shop_product USING (product_id)
)
SELECT foreign_key, missing_key, count(*) AS n_rows FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL

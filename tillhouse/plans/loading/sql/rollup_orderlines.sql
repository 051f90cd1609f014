-- Unit rows with usable ids, counted per order and product.
-- uses: ids_read
SELECT o.number AS order_id, p.number AS product_id, count(*)::INTEGER AS quantity
FROM raw_orderlines JOIN ids_read o ON o.raw_value = oid JOIN ids_read p ON p.raw_value = pid
GROUP BY ALL

-- One typed order per raw row.
-- uses: ids_read, dates_read
SELECT o.number AS order_id, p.parsed AS date_placed, s.parsed AS date_shipped, c.number AS customer_id
FROM raw_orders
LEFT JOIN ids_read o ON o.raw_value = oid
LEFT JOIN ids_read c ON c.raw_value = cid
LEFT JOIN dates_read p ON p.raw_value = ordered
LEFT JOIN dates_read s ON s.raw_value = shipped

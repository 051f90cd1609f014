-- Every delivered value as a row of its own, with its column's width if it holds text.
WITH cells AS (
  SELECT 'raw_customers' AS source_table, id AS raw_id,
         unnest(['id', 'fn', 'ln', 'ct', 'st', 'zp', 's1', 's2', 'em', 'bd']) AS column_name,
         unnest([id, fn, ln, ct, st, zp, s1, s2, em, bd]) AS raw_value
  FROM raw_customers
  UNION ALL
  SELECT 'raw_products', id, unnest(['id', 'pname', 'price', 'qoh']), unnest([id, pname, price, qoh])
  FROM raw_products
  UNION ALL
  SELECT 'raw_orders', oid, unnest(['oid', 'cid', 'ordered', 'shipped']), unnest([oid, cid, ordered, shipped])
  FROM raw_orders
  UNION ALL
  SELECT 'raw_orderlines', oid, unnest(['oid', 'pid']), unnest([oid, pid])
  FROM raw_orderlines
), widths (column_name, width) AS (
  VALUES ('fn', 32), ('ln', 30), ('ct', 32), ('st', 4), ('s1', 100), ('s2', 50), ('em', 128), ('pname', 128)
)
SELECT *, trim(raw_value, ' ') AS trimmed FROM cells LEFT JOIN widths USING (column_name)

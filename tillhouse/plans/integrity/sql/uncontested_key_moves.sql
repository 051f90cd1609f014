-- The last request to change each key, unless another such request wants the same new key.
WITH asked AS (
  SELECT seq, unnest(['zip', 'customer', 'order', 'product']) AS kind,
         unnest([zip::BIGINT, customer_id, order_id, product_id]) AS old_key,
         unnest([new_zip::BIGINT, new_customer_id, new_order_id, new_product_id]) AS new_key
  FROM key_changes WHERE op = 'U'
), counting AS (
  SELECT kind, old_key, arg_max(new_key, seq) AS new_key
  FROM asked WHERE old_key IS NOT NULL AND new_key IS NOT NULL GROUP BY kind, old_key
)
SELECT * FROM counting QUALIFY count(*) OVER (PARTITION BY kind, new_key) = 1

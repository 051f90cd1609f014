-- Cleaned orders with their outcome in a full load.
-- uses: clean_orders, screened_customers
SELECT *, CASE WHEN order_id IS NULL OR customer_id IS NULL THEN 'bad_id'
               WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key'
               WHEN customer_id IN (SELECT c.customer_id FROM screened_customers c WHERE c.outcome = 'loaded')
                 THEN 'loaded'
               ELSE 'orphan' END AS outcome
FROM clean_orders

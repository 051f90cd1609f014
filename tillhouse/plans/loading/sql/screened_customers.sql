-- Cleaned customers with their outcome in a full load.
-- uses: clean_customers, screened_cities
SELECT *, CASE WHEN customer_id IS NULL THEN 'bad_id'
               WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'duplicate_key'
               WHEN zip IN (SELECT c.zip FROM screened_cities c WHERE c.outcome = 'loaded') THEN 'loaded'
               ELSE 'orphan' END AS outcome
FROM clean_customers

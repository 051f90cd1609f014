-- All customers after the delivered ones, and their new cities, have been merged in.
-- uses: screened_cities, screened_customers
WITH accepted AS (
  SELECT * EXCLUDE (outcome) FROM screened_customers
  WHERE outcome = 'loaded' OR (outcome = 'orphan' AND zip IN (SELECT zip FROM shop_city))
)
SELECT a.* REPLACE (s.phone AS phone),
       CASE WHEN s.customer_id IS NULL THEN 'inserted'
            WHEN json_array(a.first_name, a.last_name, a.email, a.address1, a.address2, a.birthdate, a.zip)
               = json_array(s.first_name, s.last_name, s.email, s.address1, s.address2, s.birthdate, s.zip)
              THEN 'unchanged'
            ELSE 'updated' END AS action
FROM accepted a LEFT JOIN shop_customer s ON s.customer_id = a.customer_id
UNION ALL
SELECT *, 'kept' FROM shop_customer ANTI JOIN accepted USING (customer_id)

-- One typed customer per raw row.
-- uses: ids_read, dates_read, numbers_read
SELECT i.number AS customer_id,
       coalesce(left(trim(fn, ' '), 32), '') AS first_name,
       coalesce(left(trim(ln, ' '), 30), '') AS last_name,
       coalesce(left(trim(em, ' '), 128), '') AS email,
       coalesce(left(trim(s1, ' '), 100), '') AS address1,
       nullif(left(trim(s2, ' '), 50), '') AS address2,
       NULL::VARCHAR AS phone,
       d.parsed AS birthdate,
       coalesce(n.fitted, 0)::DECIMAL(5, 0) AS zip
FROM raw_customers
LEFT JOIN ids_read i ON i.raw_value = id
LEFT JOIN dates_read d ON d.raw_value = bd
LEFT JOIN numbers_read n ON n.column_name = 'zp' AND n.raw_value = zp

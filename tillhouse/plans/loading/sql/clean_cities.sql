-- One city per zip and lower-cased name, in its smallest spelling.
-- uses: numbers_read
WITH spellings AS (
  SELECT n.fitted::DECIMAL(5, 0) AS zip,
         coalesce(left(trim(ct, ' '), 32), '') AS city_name,
         coalesce(left(trim(st, ' '), 4), '') AS state_code
  FROM raw_customers JOIN numbers_read n ON n.column_name = 'zp' AND n.raw_value = zp
  WHERE trim(zp, ' ') <> ''
)
SELECT * FROM spellings
QUALIFY row_number() OVER (PARTITION BY zip, lower(city_name), lower(state_code) ORDER BY city_name, state_code) = 1

-- The date that each delivered date text starts with, if any.
-- uses: delivered_values
WITH parts AS (
  SELECT DISTINCT raw_value,
         regexp_extract(trimmed, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[^0-9]|$)', ['y', 'm', 'd']) AS iso,
         regexp_extract(trimmed, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[^0-9]|$)', ['m', 'd', 'y']) AS us
  FROM delivered_values
  WHERE column_name IN ('bd', 'ordered', 'shipped')
)
SELECT raw_value, TRY_CAST(iso.y || us.y || '-' || iso.m || us.m || '-' || iso.d || us.d AS DATE) AS parsed
FROM parts
WHERE iso.y || us.y NOT IN ('', '0000')

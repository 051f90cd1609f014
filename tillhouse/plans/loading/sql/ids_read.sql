-- The id that each usable spelling stands for.
-- uses: delivered_values
SELECT DISTINCT raw_value, TRY_CAST(trimmed AS BIGINT) AS number
FROM delivered_values
WHERE regexp_full_match(trimmed, '[0-9]+') AND TRY_CAST(trimmed AS BIGINT) IS NOT NULL

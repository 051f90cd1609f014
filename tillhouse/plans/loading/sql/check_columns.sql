-- Counts of ill-fitting values per delivered column. Magnitudes are compared as text, so none is rounded.
-- uses: delivered_values
WITH bounds (column_name, most_negative, most_positive) AS (
  VALUES ('id', NULL, '9223372036854775808'), ('oid', NULL, '9223372036854775808'),
         ('cid', NULL, '9223372036854775808'), ('pid', NULL, '9223372036854775808'),
         ('zp', NULL, '99999'), ('price', '9999.99', '9999.99'), ('qoh', '2147483648', '2147483647')
), texts AS (
  SELECT *, if(column_name = 'price', trim(regexp_replace(raw_value, '[$,]', '', 'g'), ' '), trimmed) AS bare
  FROM delivered_values LEFT JOIN bounds USING (column_name)
), numbers AS (
  SELECT *,
         most_positive IS NOT NULL AND regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS is_number,
         if(starts_with(bare, '-'), most_negative, most_positive) AS bound,
         lpad(ltrim(split_part(bare, '.', 1), '+-0'), 300, '0') || rtrim(split_part(bare, '.', 2), '0') AS magnitude,
         lpad(split_part(bound, '.', 1), 300, '0') || split_part(bound, '.', 2) AS allowed
  FROM texts
)
SELECT source_table, column_name, count(*) AS n_rows,
       count(*) FILTER (raw_value IS NULL) AS n_null,
       count(*) FILTER (trimmed = '') AS n_blank,
       count(*) FILTER (length(trimmed) > width) AS n_too_long,
       count(*) FILTER (is_number AND most_negative IS NULL AND regexp_matches(bare, '^-.*[1-9]')) AS n_negative,
       count(*) FILTER (is_number AND if(ends_with(column_name, 'id'), magnitude >= allowed, magnitude > allowed))
         AS n_out_of_range
FROM numbers
GROUP BY ALL

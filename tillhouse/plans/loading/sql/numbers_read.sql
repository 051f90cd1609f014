-- The number that each delivered zip, price or stock starts with: rounded, and then clamped as `fitted`.
-- uses: delivered_values
WITH formats (column_name, syntax, places, low, high) AS (
  VALUES ('zp', '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)', 0, 0, 99999),
         ('price', '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)', 2, -9999.99, 9999.99),
         ('qoh', '^[+-]?[0-9]+', 0, -2147483648, 2147483647)
), texts AS (
  SELECT DISTINCT formats.*, raw_value,
         if(column_name = 'price', trim(regexp_replace(raw_value, '[$,]', '', 'g'), ' '), trimmed) AS bare
  FROM delivered_values JOIN formats USING (column_name)
), starts AS (
  SELECT *, regexp_extract(bare, syntax) AS digits FROM texts
), numbers AS (
  SELECT *, if(digits = '', 0, coalesce(
           round(TRY_CAST(regexp_replace(digits, '(\.[0-9]{3}).*', '\1') AS DECIMAL(30, 3)), 3),
           if(starts_with(digits, '-'), -1000000000000, 1000000000000))) AS unrounded
  FROM starts
  WHERE raw_value IS NOT NULL
)
SELECT column_name, raw_value, digits <> '' AND digits = bare AS is_whole,
       if(places = 2, round(unrounded, 2), round(unrounded, 0)) AS rounded,
       least(greatest(rounded, low), high) AS fitted
FROM numbers

-- Cleaned cities with their outcome in a full load.
-- uses: clean_cities
SELECT *, if(count(*) OVER (PARTITION BY zip) > 1, 'duplicate_key', 'loaded') AS outcome FROM clean_cities

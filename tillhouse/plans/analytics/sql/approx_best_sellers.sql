-- Products with at least 0.2% of the delivered units, counted exactly.
-- uses: ids_read
SELECT number AS product_id, count(*) AS units_estimate, sum(count(*)) OVER ()::BIGINT AS total_units
FROM raw_orderlines JOIN ids_read ON raw_value = pid
GROUP BY number QUALIFY units_estimate * 500 >= total_units

-- Mean coordinates per in-state postcode over its raw complete rows.
WITH g AS ({gazetteer_keys})
SELECT postcode_key AS postcode, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM g
WHERE upper(state_code) = 'NSW' AND latitude IS NOT NULL AND longitude IS NOT NULL AND postcode_key IS NOT NULL
GROUP BY postcode_key

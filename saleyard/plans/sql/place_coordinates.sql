-- Mean coordinates per in-state place and postcode over complete rows.
WITH g AS ({gazetteer_keys})
SELECT place_key AS place_name, postcode_key AS postcode, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM g
WHERE upper(state_code) = 'NSW' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND place_key IS NOT NULL AND postcode_key IS NOT NULL
GROUP BY place_key, postcode_key

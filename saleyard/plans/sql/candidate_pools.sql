-- Sorted place names (duplicates kept) of each in-state postcode.
WITH g AS ({gazetteer_keys})
SELECT postcode_key AS postcode,
  coalesce(list_sort(list(place_key) FILTER (WHERE place_key IS NOT NULL)), CAST([] AS VARCHAR[])) AS places,
  CAST(count(place_key) AS INTEGER) AS n_places
FROM g
WHERE upper(state_code) = 'NSW' AND postcode_key IS NOT NULL
GROUP BY postcode_key

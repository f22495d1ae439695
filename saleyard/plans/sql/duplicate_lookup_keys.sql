-- Keys occurring more than once on the lookup side of the alias and place joins.
WITH a AS ({alias_scan}),
g AS ({gazetteer_keys}),
alias_keys AS (
  SELECT 'aliases' AS lookup, locality_key AS name_key, postcode_key,
         count(*) AS occurrences, count(DISTINCT canonical_key) AS distinct_targets
  FROM (SELECT DISTINCT locality_key, postcode_key, canonical_key FROM a)
  GROUP BY locality_key, postcode_key),
place_keys AS (
  SELECT 'places' AS lookup, place_key AS name_key, postcode_key,
         count(*) AS occurrences, count(DISTINCT (latitude, longitude)) AS distinct_targets
  FROM g WHERE upper(state_code) = 'NSW' AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY place_key, postcode_key)
SELECT lookup, name_key, postcode_key, occurrences, distinct_targets
FROM (SELECT * FROM alias_keys UNION ALL SELECT * FROM place_keys)
WHERE occurrences > 1

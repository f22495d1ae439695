-- Alias rows unchanged with normalised locality, postcode and canonical keys.
WITH c AS (
  SELECT locality, postcode, canonical_locality,
    regexp_replace(regexp_replace(locality, '{ws}+', ' ', 'g'), '^ | $', '', 'g') AS lc,
    regexp_replace(postcode, '[^\p{Nd}]', '', 'g') AS pd,
    regexp_replace(regexp_replace(canonical_locality, '{ws}+', ' ', 'g'), '^ | $', '', 'g') AS cc
  FROM locality_aliases)
SELECT locality, postcode, canonical_locality,
  CASE WHEN lc IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(lc, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS locality_key,
  CASE WHEN length(pd) < 4 THEN lpad(pd, 4, '0') ELSE pd END AS postcode_key,
  CASE WHEN cc IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(cc, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS canonical_key
FROM c

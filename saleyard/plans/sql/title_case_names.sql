-- Locality and street title-cased per run of letters, then stripped of surrounding white space.
WITH f AS ({sale_fields}),
t AS (
  SELECT source_file, line_no,
    array_to_string(list_transform(regexp_extract_all(locality, '\p{L}+|\P{L}+'),
                                   lambda x: upper(x[1]) || lower(x[2:])), '') AS loc,
    array_to_string(list_transform(regexp_extract_all(street_name, '\p{L}+|\P{L}+'),
                                   lambda x: upper(x[1]) || lower(x[2:])), '') AS street,
    locality IS NULL AS loc_null, street_name IS NULL AS street_null
  FROM f)
SELECT source_file, line_no,
  CASE WHEN loc_null THEN NULL ELSE regexp_replace(loc, '^{ws}+|{ws}+$', '', 'g') END AS locality,
  CASE WHEN street_null THEN NULL ELSE regexp_replace(street, '^{ws}+|{ws}+$', '', 'g') END AS street_name
FROM t

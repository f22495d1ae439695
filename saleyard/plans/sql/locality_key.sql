-- Locality join key: white space collapsed, ends stripped, title-cased.
WITH f AS ({sale_fields}),
c AS (SELECT source_file, line_no, locality AS locality_raw,
        regexp_replace(regexp_replace(locality, '{ws}+', ' ', 'g'), '^ | $', '', 'g') AS collapsed
      FROM f)
SELECT source_file, line_no, locality_raw,
  CASE WHEN collapsed IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(collapsed, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS locality_key
FROM c

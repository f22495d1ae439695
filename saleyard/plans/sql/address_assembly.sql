-- Display address: stripped non-blank unit, house, street; then locality, postcode joined by ', '.
WITH f AS ({sale_fields}),
p AS (
  SELECT source_file, line_no,
    nullif(regexp_replace(unit_no, '^{ws}+|{ws}+$', '', 'g'), '') AS u,
    nullif(regexp_replace(house_no, '^{ws}+|{ws}+$', '', 'g'), '') AS h,
    nullif(regexp_replace(array_to_string(list_transform(regexp_extract_all(street_name, '\p{L}+|\P{L}+'),
           lambda x: upper(x[1]) || lower(x[2:])), ''), '^{ws}+|{ws}+$', '', 'g'), '') AS s,
    nullif(regexp_replace(array_to_string(list_transform(regexp_extract_all(locality, '\p{L}+|\P{L}+'),
           lambda x: upper(x[1]) || lower(x[2:])), ''), '^{ws}+|{ws}+$', '', 'g'), '') AS l,
    nullif(regexp_replace(postcode, '^{ws}+|{ws}+$', '', 'g'), '') AS pc
  FROM f)
SELECT source_file, line_no,
  concat_ws(' ', nullif(concat_ws(' ', u, h, s), ''), nullif(concat_ws(', ', l, pc), '')) AS address
FROM p

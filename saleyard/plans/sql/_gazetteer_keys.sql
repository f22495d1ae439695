-- Gazetteer rows with normalised postcode and place keys.
SELECT postcode, place_name, state_name, state_code, latitude, longitude, accuracy,
  CASE WHEN length(regexp_replace(postcode, '[^\p{Nd}]', '', 'g')) < 4
       THEN lpad(regexp_replace(postcode, '[^\p{Nd}]', '', 'g'), 4, '0')
       ELSE regexp_replace(postcode, '[^\p{Nd}]', '', 'g') END AS postcode_key,
  CASE WHEN place_name IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(regexp_replace(regexp_replace(place_name, '{ws}+', ' ', 'g'), '^ | $', '', 'g'),
                       '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS place_key
FROM gazetteer

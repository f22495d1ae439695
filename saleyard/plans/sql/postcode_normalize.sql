-- Postcode digits, left-padded with zeros to four, never truncated.
WITH f AS ({sale_fields}),
d AS (SELECT source_file, line_no, postcode AS postcode_raw,
        regexp_replace(postcode, '[^\p{Nd}]', '', 'g') AS digits FROM f)
SELECT source_file, line_no, postcode_raw,
  CASE WHEN length(digits) < 4 THEN lpad(digits, 4, '0') ELSE digits END AS postcode_key
FROM d

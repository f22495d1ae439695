-- The 23 positional fields of every sale record (first field exactly 'B') of dat_lines.
SELECT source_file, line_no,
  nullif(string_split(value, ';')[2], '') AS district_code,
  nullif(string_split(value, ';')[3], '') AS property_id,
  nullif(string_split(value, ';')[4], '') AS sale_counter,
  nullif(string_split(value, ';')[5], '') AS downloaded_at,
  nullif(string_split(value, ';')[6], '') AS property_name,
  nullif(string_split(value, ';')[7], '') AS unit_no,
  nullif(string_split(value, ';')[8], '') AS house_no,
  nullif(string_split(value, ';')[9], '') AS street_name,
  nullif(string_split(value, ';')[10], '') AS locality,
  nullif(string_split(value, ';')[11], '') AS postcode,
  nullif(string_split(value, ';')[12], '') AS area_raw,
  nullif(string_split(value, ';')[13], '') AS area_type,
  nullif(string_split(value, ';')[14], '') AS contract_date_raw,
  nullif(string_split(value, ';')[15], '') AS settlement_date_raw,
  nullif(string_split(value, ';')[16], '') AS purchase_price_raw,
  nullif(string_split(value, ';')[17], '') AS zoning,
  nullif(string_split(value, ';')[18], '') AS nature_of_property,
  nullif(string_split(value, ';')[19], '') AS primary_purpose,
  nullif(string_split(value, ';')[20], '') AS strata_lot_no,
  nullif(string_split(value, ';')[21], '') AS component_code,
  nullif(string_split(value, ';')[22], '') AS sale_code,
  nullif(string_split(value, ';')[23], '') AS percent_interest,
  nullif(string_split(value, ';')[24], '') AS dealing_number
FROM dat_lines
WHERE split_part(value, ';', 1) = 'B'

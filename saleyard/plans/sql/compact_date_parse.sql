-- Contract and settlement dates from exactly eight digits naming a real day.
WITH f AS ({sale_fields})
SELECT source_file, line_no,
  contract_date_raw,
  CASE WHEN regexp_full_match(contract_date_raw, '[0-9]{8}')
       THEN CAST(try_strptime(contract_date_raw, '%Y%m%d') AS DATE) END AS contract_date,
  settlement_date_raw,
  CASE WHEN regexp_full_match(settlement_date_raw, '[0-9]{8}')
       THEN CAST(try_strptime(settlement_date_raw, '%Y%m%d') AS DATE) END AS settlement_date
FROM f

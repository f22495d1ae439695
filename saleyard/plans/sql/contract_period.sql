-- Contract year and zero-padded year-month.
WITH f AS ({sale_fields}),
d AS (SELECT source_file, line_no,
        CASE WHEN regexp_full_match(contract_date_raw, '[0-9]{8}')
             THEN CAST(try_strptime(contract_date_raw, '%Y%m%d') AS DATE) END AS contract_date
      FROM f)
SELECT source_file, line_no, contract_date, CAST(year(contract_date) AS INTEGER) AS year,
  strftime(contract_date, '%Y-%m') AS month
FROM d

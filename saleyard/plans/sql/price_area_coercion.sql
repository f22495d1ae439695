-- Price and area parsed from whole decimal text, else null.
WITH f AS ({sale_fields})
SELECT source_file, line_no, purchase_price_raw AS price_raw,
  CASE WHEN regexp_full_match(purchase_price_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(purchase_price_raw AS DOUBLE)) THEN TRY_CAST(purchase_price_raw AS DOUBLE) END AS purchase_price,
  area_raw,
  CASE WHEN regexp_full_match(area_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(area_raw AS DOUBLE)) THEN TRY_CAST(area_raw AS DOUBLE) END AS area
FROM f

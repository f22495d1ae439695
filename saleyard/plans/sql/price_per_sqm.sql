-- Unit price where the area in square metres is positive.
WITH f AS ({sale_fields}),
v AS (SELECT source_file, line_no, area_type,
        CASE WHEN regexp_full_match(purchase_price_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(purchase_price_raw AS DOUBLE)) THEN TRY_CAST(purchase_price_raw AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(area_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(area_raw AS DOUBLE)) THEN TRY_CAST(area_raw AS DOUBLE) END AS area
      FROM f),
s AS (SELECT source_file, line_no, price, CASE WHEN area_type = 'H' THEN area * 10000 ELSE area END AS sqm FROM v)
SELECT source_file, line_no, CASE WHEN sqm > 0 THEN price / sqm END AS price_per_sqm FROM s

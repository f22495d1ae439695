-- Area in square metres: times 10,000 when the unit is exactly 'H'.
WITH f AS ({sale_fields}),
a AS (SELECT source_file, line_no, area_type,
        CASE WHEN regexp_full_match(area_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(area_raw AS DOUBLE)) THEN TRY_CAST(area_raw AS DOUBLE) END AS area
      FROM f)
SELECT source_file, line_no, area_type,
  CASE WHEN area_type = 'H' THEN area * 10000 ELSE area END AS area_sqm
FROM a

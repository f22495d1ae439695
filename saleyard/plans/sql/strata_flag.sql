-- Strata when the strata lot field is present.
WITH f AS ({sale_fields})
SELECT source_file, line_no, strata_lot_no IS NOT NULL AS is_strata FROM f

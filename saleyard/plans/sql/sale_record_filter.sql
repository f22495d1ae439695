-- Positions of the sale-record lines: first ';' field exactly 'B'.
SELECT source_file, line_no FROM dat_lines WHERE split_part(value, ';', 1) = 'B'

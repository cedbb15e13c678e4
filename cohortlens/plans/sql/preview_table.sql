-- First six sheet rows with the sheet's dimensions.
SELECT *, (SELECT count(*) FROM gameplay_log) AS total_rows, CAST(7 AS INTEGER) AS total_cols
FROM (SELECT * FROM gameplay_log ORDER BY sheet_row LIMIT 6)

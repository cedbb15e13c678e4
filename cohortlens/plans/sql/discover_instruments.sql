-- Survey instruments from timestamp and completion fields.
SELECT instrument, CAST(row_number() OVER (ORDER BY o, instrument) AS INTEGER) AS position FROM (
    SELECT regexp_replace(field_name, '_(timestamp|complete)$', '') AS instrument, min(field_order) AS o
    FROM data_dictionary WHERE regexp_matches(field_name, '_(timestamp|complete)$') GROUP BY 1)

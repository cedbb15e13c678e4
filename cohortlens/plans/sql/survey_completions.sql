-- Survey activity: rows where an instrument was started or has a completion code.
SELECT * FROM (
WITH inst AS (
    SELECT regexp_replace(field_name, '_(timestamp|complete)$', '') AS survey_instrument
    FROM data_dictionary WHERE regexp_matches(field_name, '_(timestamp|complete)$') GROUP BY 1
),
cells AS (
    UNPIVOT (SELECT export_pos, record_id, COLUMNS(lambda c: regexp_matches(c, '_(timestamp|complete)$')) FROM record_export)
    ON COLUMNS(* EXCLUDE (export_pos, record_id)) INTO NAME field VALUE v
)
SELECT r.export_pos, r.record_id, i.survey_instrument,
    coalesce((SELECT first(v) FROM cells c WHERE c.export_pos = r.export_pos AND c.field = i.survey_instrument || '_timestamp'), '') AS survey_timestamp,
    coalesce((SELECT first(v) FROM cells c WHERE c.export_pos = r.export_pos AND c.field = i.survey_instrument || '_complete'), '') AS survey_complete
FROM record_export r CROSS JOIN inst i
) WHERE survey_timestamp <> '' OR survey_complete <> ''

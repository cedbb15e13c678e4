-- Every dictionary field for every export row; absent columns and nulls read as ''.
WITH dict AS (SELECT field_name, field_type FROM data_dictionary WHERE field_name <> 'record_id'),
cols AS (SELECT column_name AS c FROM information_schema.columns WHERE table_name = 'record_export'),
fields AS (
    SELECT field_name AS f FROM dict WHERE field_type <> 'checkbox'
    UNION ALL
    SELECT c FROM dict JOIN cols ON dict.field_type = 'checkbox' AND regexp_matches(c, '^' || dict.field_name || '___.+$')
),
cells AS (
    SELECT DISTINCT export_pos, field, v FROM (
        UNPIVOT (SELECT * EXCLUDE (record_id, redcap_event_name) FROM record_export)
        ON COLUMNS(* EXCLUDE (export_pos)) INTO NAME field VALUE v)
)
SELECT r.export_pos, r.record_id, r.redcap_event_name, fields.f AS field_name, coalesce(cells.v, '') AS value
FROM record_export r CROSS JOIN fields
LEFT JOIN cells ON cells.export_pos = r.export_pos AND cells.field = fields.f

-- The global-ID column of the record export, from its column names.
WITH cols AS (SELECT column_name AS c, ordinal_position AS pos FROM information_schema.columns WHERE table_name = 'record_export')
SELECT coalesce(
    (SELECT c FROM cols JOIN (VALUES ('guid', 1), ('global_unique_identifier', 2), ('participant_guid', 3), ('unique_id', 4), ('study_id', 5)) pref(name, rank)
        ON cols.c = pref.name ORDER BY rank LIMIT 1),
    (SELECT c FROM cols WHERE lower(c) LIKE '%guid%' OR lower(c) LIKE '%unique%' ORDER BY pos LIMIT 1)) AS guid_field

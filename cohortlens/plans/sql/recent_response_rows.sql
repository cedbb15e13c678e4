-- The recent form responses of 'Form Responses 1' documents.
WITH rows AS (
    SELECT fetch_id, "values"[1] AS header, "values"[pos] AS r, CAST(pos - 1 AS INTEGER) AS row_number
    FROM sheet_grids, range(2, len("values") + 1) t(pos)
    WHERE "values" IS NOT NULL AND tab_name = 'Form Responses 1'
),
named AS (
    SELECT *, list_transform(header, lambda h: replace(h, ' ', '_')) AS names,
        CASE WHEN len(header) >= 1 THEN r[1] END AS first_cell
    FROM rows
),
out AS (
    SELECT fetch_id, row_number,
        CASE WHEN list_position(names, 'Timestamp') > 0 THEN r[list_position(names, 'Timestamp')] END AS Timestamp,
        CASE WHEN list_position(names, 'Participant_ID') > 0 THEN r[list_position(names, 'Participant_ID')] END AS Participant_ID,
        CASE WHEN list_position(names, 'Issue_Type') > 0 THEN r[list_position(names, 'Issue_Type')] END AS Issue_Type,
        CASE WHEN list_position(names, 'Description') > 0 THEN r[list_position(names, 'Description')] END AS Description,
        CASE WHEN list_position(names, 'Contact_Preference') > 0 THEN r[list_position(names, 'Contact_Preference')] END AS Contact_Preference,
        CASE WHEN regexp_matches(first_cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})') THEN try_strptime(
            regexp_extract(first_cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 3) || '-' || lpad(regexp_extract(first_cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 1), 2, '0') || '-' || lpad(regexp_extract(first_cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 2), 2, '0') || ' ' ||
            lpad(regexp_extract(first_cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 4), 2, '0') || ':' || lpad(regexp_extract(first_cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 5), 2, '0') || ':' || lpad(regexp_extract(first_cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 6), 2, '0'), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM named
)
SELECT * FROM out WHERE ts >= TIMESTAMP '2026-06-16 12:00:00'

-- Form-response rows with named columns.
WITH rows AS (
    SELECT fetch_id, "values"[1] AS header, "values"[pos] AS r, CAST(pos - 1 AS INTEGER) AS row_number
    FROM sheet_grids, range(2, len("values") + 1) t(pos)
    WHERE "values" IS NOT NULL
),
named AS (SELECT *, list_transform(header, lambda h: replace(h, ' ', '_')) AS names FROM rows)
SELECT fetch_id, row_number,
    CASE WHEN list_position(names, 'Timestamp') > 0 THEN r[list_position(names, 'Timestamp')] END AS Timestamp,
    CASE WHEN list_position(names, 'Participant_ID') > 0 THEN r[list_position(names, 'Participant_ID')] END AS Participant_ID,
    CASE WHEN list_position(names, 'Issue_Type') > 0 THEN r[list_position(names, 'Issue_Type')] END AS Issue_Type,
    CASE WHEN list_position(names, 'Description') > 0 THEN r[list_position(names, 'Description')] END AS Description,
    CASE WHEN list_position(names, 'Contact_Preference') > 0 THEN r[list_position(names, 'Contact_Preference')] END AS Contact_Preference
FROM named

-- Tab 'Sheet1', rectangle A1:C50, header from the rectangle's first row.
WITH docs AS (
    SELECT fetch_id, list_transform("values"[1:50], lambda r: r[1:3]) AS v FROM sheet_grids WHERE tab_name = 'Sheet1' AND "values" IS NOT NULL
),
rows AS (SELECT fetch_id, v[1] AS header, v[pos] AS r, CAST(pos - 1 AS INTEGER) AS row_number FROM docs, range(2, len(v) + 1) t(pos)),
named AS (SELECT *, list_transform(header, lambda h: replace(h, ' ', '_')) AS names FROM rows)
SELECT fetch_id, row_number,
    CASE WHEN list_position(names, 'Timestamp') > 0 THEN r[list_position(names, 'Timestamp')] END AS Timestamp,
    CASE WHEN list_position(names, 'Participant_ID') > 0 THEN r[list_position(names, 'Participant_ID')] END AS Participant_ID,
    CASE WHEN list_position(names, 'Issue_Type') > 0 THEN r[list_position(names, 'Issue_Type')] END AS Issue_Type
FROM named

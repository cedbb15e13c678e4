-- Per 'Form Responses 1' document: data rows and rows since 2026-06-16 12:00 UTC.
WITH docs AS (SELECT fetch_id, "values" FROM sheet_grids WHERE tab_name = 'Form Responses 1'),
cells AS (
    SELECT fetch_id, CASE WHEN len("values"[1]) >= 1 THEN "values"[pos][1] END AS cell
    FROM docs, range(2, coalesce(len("values"), 0) + 1) t(pos)
),
parsed AS (SELECT fetch_id, CASE WHEN regexp_matches(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})') THEN try_strptime(
            regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 3) || '-' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 1), 2, '0') || '-' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 2), 2, '0') || ' ' ||
            lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 4), 2, '0') || ':' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 5), 2, '0') || ':' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 6), 2, '0'), '%Y-%m-%d %H:%M:%S') END AS ts FROM cells),
agg AS (SELECT fetch_id, count(*) AS total_rows, count(*) FILTER (WHERE ts >= TIMESTAMP '2026-06-16 12:00:00') AS recent_count FROM parsed GROUP BY fetch_id)
SELECT d.fetch_id, coalesce(a.total_rows, 0) AS total_rows, coalesce(a.recent_count, 0) AS recent_count,
    coalesce(a.recent_count, 0) > 0 AS has_recent, DATE '2026-06-16' AS cutoff_date
FROM docs d LEFT JOIN agg a ON d.fetch_id = a.fetch_id

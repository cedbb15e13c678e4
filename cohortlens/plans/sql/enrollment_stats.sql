-- Enrollment summary at 2026-06-30.
WITH enrolled AS (
    SELECT record_id, min(CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS earliest
    FROM record_export GROUP BY record_id
    HAVING bool_or(coalesce(guid IS NOT NULL AND guid NOT IN ('', 'NA'), false))
)
SELECT count(*) AS total_enrolled,
    count(*) FILTER (WHERE earliest >= DATE '2026-06-24') AS weekly_enrolled,
    'June 2026' AS current_month, 'guid' AS guid_field, 'interview_date' AS date_field,
    count(earliest) AS valid_dates_count,
    CASE WHEN count(earliest) > 0 THEN strftime(min(earliest), '%Y-%m-%d') || ' to ' || strftime(max(earliest), '%Y-%m-%d') ELSE 'No valid dates' END AS date_range
FROM enrolled

-- Enrolled records with no usable date.
WITH enrolled AS (
    SELECT record_id, min(CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS earliest
    FROM record_export GROUP BY record_id
    HAVING bool_or(coalesce(guid IS NOT NULL AND guid NOT IN ('', 'NA'), false))
)
SELECT record_id FROM enrolled WHERE earliest IS NULL

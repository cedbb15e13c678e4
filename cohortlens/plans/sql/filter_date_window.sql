-- Rows of any event dated in June 2026.
SELECT export_pos, record_id, redcap_event_name, d AS interview_date_parsed
FROM (SELECT *, CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM record_export)
WHERE d BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'

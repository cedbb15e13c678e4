-- Audit-log rows of the 200-day window.
WITH logged AS (SELECT *, CASE WHEN regexp_matches(substr(timestamp, 1, 16), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(substr(timestamp, 1, 16), '%Y-%m-%d %H:%M') END AS log_ts FROM audit_log)
SELECT log_id, coalesce(timestamp, '') AS timestamp, coalesce(username, '') AS username, coalesce(action, '') AS action,
    coalesce(details, '') AS details, coalesce(record, '') AS record, log_ts
FROM logged WHERE log_ts >= TIMESTAMP '2025-12-12 12:00:00'

-- The log table after merging the landed log: one row per log entry.
SELECT DISTINCT log_id, log_ts, CAST(log_ts AS DATE) AS log_date, username, ip, action, details, record
FROM (SELECT *, CASE WHEN regexp_matches(substr(timestamp, 1, 16), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(substr(timestamp, 1, 16), '%Y-%m-%d %H:%M') END AS log_ts FROM audit_log)

-- One row per distinct log entry, all columns unchanged.
SELECT DISTINCT log_id, timestamp, username, ip, action, details, record FROM audit_log

WITH enrolled AS (
  SELECT DISTINCT record_id FROM record_export WHERE guid IS NOT NULL AND guid NOT IN ('', 'NA')
), timed AS (
  SELECT *, try_strptime(left(timestamp, 16), '%Y-%m-%d %H:%M') AS log_ts FROM audit_log
)
SELECT log_id, coalesce(timestamp, '') AS timestamp, coalesce(username, '') AS username, coalesce(action, '') AS action,
       coalesce(details, '') AS details, coalesce(record, '') AS record, log_ts
FROM timed
WHERE record IN (SELECT record_id FROM enrolled)
  AND log_ts BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-03-31 12:00:00'

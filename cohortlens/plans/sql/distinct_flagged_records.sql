-- Distinct records per tag in the window.
WITH logged AS (SELECT *, CASE WHEN regexp_matches(substr(timestamp, 1, 16), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(substr(timestamp, 1, 16), '%Y-%m-%d %H:%M') END AS log_ts FROM audit_log),
win AS (SELECT * FROM logged WHERE log_ts >= TIMESTAMP '2025-12-12 12:00:00'),
tagged AS (
    SELECT log_id, record, log_ts,
        coalesce(regexp_matches(action, '(?is)w4.*acute.*person'), false) OR coalesce(regexp_matches(details, '(?is)w4.*acute.*person'), false) AS anchor,
        coalesce(regexp_matches(action, '(?is)reason.*for.*withdrawal'), false) OR coalesce(regexp_matches(details, '(?is)reason.*for.*withdrawal'), false) AS withdrawal,
        coalesce(regexp_matches(action, '(?is)w12.*booster.*(remote|person)'), false) AS done_w12,
        coalesce(regexp_matches(action, '(?is)w16.*follow.*up.*(remote|person)'), false) AS done_w16,
        coalesce(regexp_matches(action, '(?is)w28.*follow.*up.*(remote|person)'), false) AS done_w28
    FROM win WHERE coalesce(record, '') <> ''
)
SELECT * FROM (VALUES
    ('anchor', (SELECT count(DISTINCT record) FROM tagged WHERE anchor)),
    ('withdrawal', (SELECT count(DISTINCT record) FROM tagged WHERE withdrawal)),
    ('done_w12', (SELECT count(DISTINCT record) FROM tagged WHERE done_w12)),
    ('done_w16', (SELECT count(DISTINCT record) FROM tagged WHERE done_w16)),
    ('done_w28', (SELECT count(DISTINCT record) FROM tagged WHERE done_w28))) t(tag, records)

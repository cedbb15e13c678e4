-- Dashboard wording of the upcoming follow-ups.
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
),
anchors AS (
    SELECT record AS record_id, max(log_ts) AS anchor_ts FROM tagged WHERE anchor AND log_ts IS NOT NULL GROUP BY record
),
flags AS (SELECT record, bool_or(withdrawal) AS wd, bool_or(done_w12) AS d12, bool_or(done_w16) AS d16, bool_or(done_w28) AS d28 FROM tagged GROUP BY record),
ms AS (SELECT * FROM (VALUES ('Week 12', 56), ('Week 16', 84), ('Week 28', 168)) t(follow_up_type, off)),
up AS (
    SELECT a.record_id, ms.follow_up_type, CAST(a.anchor_ts AS DATE) AS w4, CAST(a.anchor_ts AS DATE) + ms.off AS due,
        CAST(datediff('day', DATE '2026-06-30', CAST(a.anchor_ts AS DATE) + ms.off) AS INTEGER) AS days_until_due
    FROM anchors a JOIN flags f ON a.record_id = f.record CROSS JOIN ms
    WHERE NOT f.wd AND NOT CASE ms.follow_up_type WHEN 'Week 12' THEN f.d12 WHEN 'Week 16' THEN f.d16 ELSE f.d28 END
)
SELECT record_id AS Participant, follow_up_type AS Follow_Up, strftime(due, '%m/%d') AS Due_Date,
    CASE WHEN days_until_due < 0 THEN 'Overdue by ' || CAST(-days_until_due AS VARCHAR) || ' days'
         WHEN days_until_due = 0 THEN 'Send Today' ELSE 'Send in ' || CAST(days_until_due AS VARCHAR) || ' days' END AS Status
FROM up WHERE abs(days_until_due) <= 14

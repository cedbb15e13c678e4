-- Participant sessions among the week's events.
WITH u AS (
SELECT CAST(CASE calendar_id WHEN 'c_4be1d07a9f@group.calendar.example.org' THEN 1 ELSE 2 END AS INTEGER) AS source_pos,
    calendar_id, fetch_id, CAST(pos - 1 AS INTEGER) AS item_pos,
    items[pos].id AS id, items[pos].status AS status, items[pos].summary AS summary, items[pos].description AS description,
    items[pos]."start".dateTime AS start_date_time, items[pos]."start".date AS start_date
FROM calendar_pages, range(1, len(items) + 1) t(pos)
WHERE calendar_id IN ('c_4be1d07a9f@group.calendar.example.org', 'c_91f3aa02ce@group.calendar.example.org')
),
timed AS (
    SELECT *, CASE
        WHEN start_date_time IS NOT NULL THEN
            CASE WHEN regexp_matches(start_date_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') THEN
                CASE WHEN regexp_matches(start_date_time, '(Z|[+-]\d{2}:?\d{2})$') THEN timezone('UTC', TRY_CAST(start_date_time AS TIMESTAMPTZ))
                     ELSE TRY_CAST(start_date_time AS TIMESTAMP) END END
        ELSE CAST(try_strptime(start_date, '%Y-%m-%d') AS TIMESTAMP) END AS start_ts
    FROM u
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY calendar_id ORDER BY source_pos, fetch_id, item_pos) AS rn
        FROM timed WHERE start_ts BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-07 23:59:59')
    WHERE rn <= 100
),
appts AS (
    SELECT * FROM kept WHERE coalesce(contains(lower(summary), 'focus training session') OR contains(lower(summary), 'clinician follow-up interview'), false)
)
SELECT fetch_id, item_pos, summary FROM appts

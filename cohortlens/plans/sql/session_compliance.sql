-- Traditional arm compliance at 2026-06-30 12:00:00 UTC.
WITH s AS (
    SELECT subject_id, session,
        coalesce(
            CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END,
            CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(substr(start_time, 1, 16), '%Y-%m-%d %H:%M') END,
            CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2}') THEN try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') END
        ) AS start_ts
    FROM portal_sessions
    WHERE NOT coalesce(regexp_matches(subject_id, '(?i)test'), false)
),
per AS (
    SELECT subject_id AS id, min(start_ts) AS first_start, count(session) AS total_sessions
    FROM s GROUP BY subject_id HAVING min(start_ts) IS NOT NULL
),
w AS (
    SELECT *, (epoch_us(TIMESTAMP '2026-06-30 12:00:00') - epoch_us(first_start)) / 604800e6 AS w FROM per
)
SELECT id,
    CAST(least(ceil(w), 4) AS BIGINT) AS current_week,
    round_even(w * 100, 0) / 100 + 0.0 AS weeks_from_start,
    CAST(total_sessions AS BIGINT) AS total_sessions,
    CAST(least(round_even(w * 4, 0), 16) AS BIGINT) AS expected_sessions,
    CAST(least(round_even(w * 4, 0), 16) AS BIGINT) - CAST(total_sessions AS BIGINT) AS sessions_behind,
    strftime(first_start, '%Y-%m-%d') AS start_date,
    CASE WHEN CAST(least(round_even(w * 4, 0), 16) AS BIGINT) - total_sessions > 0
        THEN 'Behind by ' || CAST(CAST(least(round_even(w * 4, 0), 16) AS BIGINT) - total_sessions AS VARCHAR)
        ELSE 'On Track' END AS status
FROM w
WHERE w <= 5

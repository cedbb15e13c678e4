-- Participants behind in either arm, each by its own arm's rules.
WITH gp AS (
    SELECT sheet_row, referral_id AS id,
        CASE WHEN regexp_matches(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})') THEN try_strptime(
            regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 3) || '-' || lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 1), 2, '0') || '-' || lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 2), 2, '0') || ' ' ||
            lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 4), 2, '0') || ':' || lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 5), 2, '0') || ':' || lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 6), 2, '0'), '%Y-%m-%d %H:%M:%S') END AS ts,
        event_type AS event,
        CASE WHEN regexp_matches(trim(week_no, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(week_no, E' \t\n\r') AS DOUBLE) END AS week,
        CASE WHEN regexp_matches(trim(session_no, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(session_no, E' \t\n\r') AS DOUBLE) END AS session,
        CASE WHEN regexp_matches(trim(turns_completed, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(turns_completed, E' \t\n\r') AS DOUBLE) END AS turns
    FROM gameplay_log
    WHERE event_type = 'Gameplay'
      AND NOT coalesce(referral_id IN ('123456789', '12345678') OR lower(referral_id) LIKE '%test%', false)
),
anchor AS (
    SELECT id, ts AS start_trial FROM (
        SELECT id, ts, row_number() OVER (PARTITION BY id ORDER BY sheet_row) AS rn FROM gp WHERE week = 1 AND session = 1
    ) WHERE rn = 1 AND ts IS NOT NULL
),
grid AS (
    SELECT id, CAST(w AS INTEGER) AS week, start_trial + to_days(CAST(7 * (w - 1) AS INTEGER)) AS start,
        start_trial + to_days(CAST(7 * w AS INTEGER)) AS "end"
    FROM anchor, range(1, 5) t(w)
),
sess AS (
    SELECT id, week, max(session) AS sess_cnt FROM gp
    WHERE turns = 180 AND week IS NOT NULL AND session IS NOT NULL GROUP BY id, week
),
scored AS (
    SELECT g.id, g.week, g.start, g."end", coalesce(s.sess_cnt, 0.0) AS sess_cnt,
        round_even((epoch_us(TIMESTAMP '2026-06-30 12:00:00') - epoch_us(g.start)) / 604800e6 * 100, 0) / 100 + 0.0 AS time_from_start,
        round_even((epoch_us(TIMESTAMP '2026-06-30 12:00:00') - epoch_us(g.start)) / 86400e6 * (4.0 / 7) * 100, 0) / 100 + 0.0 AS expect_cnt
    FROM grid g LEFT JOIN sess s ON g.id IS NOT DISTINCT FROM s.id AND CAST(g.week AS DOUBLE) = s.week
),
weeks AS (
    SELECT *, sess_cnt + 1 < expect_cnt AS late FROM scored WHERE time_from_start > 0 AND time_from_start < 5
),
top AS (
    SELECT id, time_from_start AS w, start,
        row_number() OVER (PARTITION BY id ORDER BY time_from_start DESC, week ASC) AS rn FROM weeks
),
tot AS (SELECT id, sum(sess_cnt) AS total FROM weeks GROUP BY id),
summary AS (
    SELECT t.id,
        CAST(least(ceil(t.w), 4) AS INTEGER) AS current_week,
        t.w AS weeks_from_start,
        CAST(x.total AS DOUBLE) AS total_sessions_completed,
        least(round_even(t.w * 4 * 100, 0) / 100 + 0.0, 16.0) AS expected_sessions,
        round_even((least(round_even(t.w * 4 * 100, 0) / 100 + 0.0, 16.0) - x.total) * 100, 0) / 100 + 0.0 AS sessions_behind,
        strftime(t.start - to_days(CAST(7 * (least(ceil(t.w), 4) - 1) AS INTEGER)), '%Y-%m-%d') AS start_date
    FROM top t JOIN tot x ON t.id IS NOT DISTINCT FROM x.id WHERE t.rn = 1
),
status AS (
    SELECT id, current_week, total_sessions_completed,
        CAST(least(round_even(weeks_from_start * 4, 0), 16) AS BIGINT) AS expected,
        CASE WHEN sessions_behind > 0 THEN 'Behind by ' || CAST(CAST(round_even(sessions_behind, 0) AS BIGINT) AS VARCHAR) ELSE 'On Track' END AS status
    FROM summary
),
ps AS (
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
    FROM ps GROUP BY subject_id HAVING min(start_ts) IS NOT NULL
),
w AS (
    SELECT *, (epoch_us(TIMESTAMP '2026-06-30 12:00:00') - epoch_us(first_start)) / 604800e6 AS w FROM per
),
trad AS (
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
)
SELECT 'gamified' AS arm, id, CAST(current_week AS BIGINT) AS current_week, total_sessions_completed AS completed, expected, status
FROM status WHERE status LIKE 'Behind by%'
UNION ALL
SELECT 'traditional', id, current_week, CAST(total_sessions AS DOUBLE), expected_sessions, status FROM trad WHERE sessions_behind > 0

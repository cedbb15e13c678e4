-- Late participant-weeks.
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
)
SELECT id, week, start, "end", sess_cnt, time_from_start, expect_cnt, late FROM weeks WHERE late

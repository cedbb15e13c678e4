-- Status of the daily rebuild for 2026-06-30: every report written, with its row count.
WITH counts AS (
SELECT 'eligible_participants' AS report, (SELECT count(*) FROM (
WITH s AS (
    SELECT *, CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d, coalesce(r01es_commute = '1' AND r01es_local = '1' AND r01es_phone = '1' AND r01es_computer = '1' AND r01es_bpd = '0' AND r01es_psychotherapy = '0' AND r01es_druguse = '0' AND medchng = '0' AND r01es_medstop = '0' AND r01es_medstart = '0' AND (CASE WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(phq8score, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '(?i)^[+-]?inf(inity)?$') THEN CASE WHEN regexp_replace(phq8score, '^\s+|\s+$', '', 'g') LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) >= 17, false) AS eligible
    FROM record_export WHERE redcap_event_name = 'eligibility_screen_arm_1'
)
SELECT CASE WHEN r01es_name IS NULL OR r01es_name = '' THEN 'Unknown' ELSE regexp_extract(r01es_name, '(?s)^(\S*)', 1) END AS first_name,
    r01es_phonenumber AS phone_number, d AS interview_date,
    'https://records.example.org/record?id=' || record_id AS link_to_record_id
FROM s WHERE eligible AND d BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
)) AS row_count
UNION ALL
SELECT 'weekly_screening_stats' AS report, (SELECT count(*) FROM (
WITH s AS (
    SELECT *, CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d, coalesce(r01es_commute = '1' AND r01es_local = '1' AND r01es_phone = '1' AND r01es_computer = '1' AND r01es_bpd = '0' AND r01es_psychotherapy = '0' AND r01es_druguse = '0' AND medchng = '0' AND r01es_medstop = '0' AND r01es_medstart = '0' AND (CASE WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(phq8score, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '(?i)^[+-]?inf(inity)?$') THEN CASE WHEN regexp_replace(phq8score, '^\s+|\s+$', '', 'g') LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) >= 17, false) AS eligible
    FROM record_export WHERE redcap_event_name = 'eligibility_screen_arm_1'
)
SELECT count(*) AS total_screenings, count(*) FILTER (WHERE eligible) AS eligible_count,
    count(*) FILTER (WHERE eligible AND coalesce(r01es_hispanic = '1', false)) AS hispanic_count
FROM s WHERE d BETWEEN DATE '2026-06-23' AND DATE '2026-06-30'
)) AS row_count
UNION ALL
SELECT 'enrollment_stats' AS report, (SELECT count(*) FROM (
WITH enrolled AS (
    SELECT record_id, min(CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS earliest
    FROM record_export GROUP BY record_id
    HAVING bool_or(coalesce(guid IS NOT NULL AND guid NOT IN ('', 'NA'), false))
)
SELECT count(*) AS total_enrolled,
    count(*) FILTER (WHERE earliest >= DATE '2026-06-24') AS weekly_enrolled,
    'June 2026' AS current_month, 'guid' AS guid_field, 'interview_date' AS date_field,
    count(earliest) AS valid_dates_count,
    CASE WHEN count(earliest) > 0 THEN strftime(min(earliest), '%Y-%m-%d') || ' to ' || strftime(max(earliest), '%Y-%m-%d') ELSE 'No valid dates' END AS date_range
FROM enrolled
)) AS row_count
UNION ALL
SELECT 'monthly_enrollment' AS report, (SELECT count(*) FROM (
WITH enrolled AS (
    SELECT record_id, min(CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS earliest
    FROM record_export GROUP BY record_id
    HAVING bool_or(coalesce(guid IS NOT NULL AND guid NOT IN ('', 'NA'), false))
)
SELECT strftime(earliest, '%Y-%m') AS month, count(*) AS count FROM enrolled WHERE earliest IS NOT NULL GROUP BY 1
)) AS row_count
UNION ALL
SELECT 'enrollment_progress' AS report, (SELECT count(*) FROM (
WITH enrolled AS (
    SELECT record_id, min(CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS earliest
    FROM record_export GROUP BY record_id
    HAVING bool_or(coalesce(guid IS NOT NULL AND guid NOT IN ('', 'NA'), false))
),
st AS (SELECT count(*) AS total_enrolled, count(*) FILTER (WHERE earliest >= DATE '2026-06-24') AS weekly_enrolled FROM enrolled),
plan AS (SELECT CAST(date_trunc('month', try_strptime(Date, '%d-%b-%y')) AS DATE) AS month, Target, Total FROM enrollment_targets),
goal AS (
    SELECT coalesce((SELECT Total FROM plan WHERE month <= DATE '2026-06-30' ORDER BY month DESC LIMIT 1), 600) AS total_goal,
        CAST(ceil(coalesce((SELECT Target FROM plan WHERE month <= DATE '2026-06-30' ORDER BY month DESC LIMIT 1), 15) / 4.0) AS BIGINT) AS weekly_goal
),
m AS (
    SELECT 'total' AS metric, total_enrolled AS actual, CAST(total_goal AS BIGINT) AS goal FROM st, goal
    UNION ALL SELECT 'weekly', weekly_enrolled, weekly_goal FROM st, goal
),
p AS (SELECT *, CASE WHEN goal > 0 THEN least(round_even(actual * 1.0 / goal * 100 * 10, 0) / 10, 100.0) ELSE 0.0 END AS pct FROM m)
SELECT metric, actual, goal, pct, CASE WHEN pct >= 80 THEN 'green' WHEN pct >= 50 THEN 'orange' ELSE 'red' END AS band,
    actual >= goal AS goal_reached, CASE WHEN actual >= goal THEN 0 ELSE goal - actual END AS remaining
FROM p
)) AS row_count
UNION ALL
SELECT 'monthly_vs_target' AS report, (SELECT count(*) FROM (
WITH enrolled AS (
    SELECT record_id, min(CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS earliest
    FROM record_export GROUP BY record_id
    HAVING bool_or(coalesce(guid IS NOT NULL AND guid NOT IN ('', 'NA'), false))
),
monthly AS (SELECT strftime(earliest, '%Y-%m') AS month_key, count(*) AS actual FROM enrolled WHERE earliest IS NOT NULL GROUP BY 1),
plan AS (SELECT CAST(date_trunc('month', try_strptime(Date, '%d-%b-%y')) AS DATE) AS month, Target FROM enrollment_targets),
j AS (
    SELECT strftime(p.month, '%Y-%m') AS month_key, p.month, p.Target, coalesce(m.actual, 0) AS actual
    FROM plan p LEFT JOIN monthly m ON strftime(p.month, '%Y-%m') = m.month_key
    WHERE p.month IS NOT NULL AND p.month <= DATE '2026-06-01'
)
SELECT month_key,
    ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'][month(month)] || ' ' || CAST(year(month) AS VARCHAR) AS Month,
    Target, CAST(actual AS BIGINT) AS Actual,
    CASE WHEN Target > 0 THEN regexp_replace(printf('%.1f', round_even(actual * 100.0 / Target * 10, 0) / 10), '\.0$', '') || '%' ELSE '0%' END AS Percent,
    CASE WHEN Target > 0 AND round_even(actual * 100.0 / Target * 10, 0) / 10 >= 80 THEN 'good'
         WHEN Target > 0 AND round_even(actual * 100.0 / Target * 10, 0) / 10 < 50 THEN 'poor' ELSE '' END AS flag
FROM j
)) AS row_count
UNION ALL
SELECT 'screening_vs_target' AS report, (SELECT count(*) FROM (
WITH s AS (
    SELECT *, CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d, coalesce(r01es_commute = '1' AND r01es_local = '1' AND r01es_phone = '1' AND r01es_computer = '1' AND r01es_bpd = '0' AND r01es_psychotherapy = '0' AND r01es_druguse = '0' AND medchng = '0' AND r01es_medstop = '0' AND r01es_medstart = '0' AND (CASE WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(phq8score, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '(?i)^[+-]?inf(inity)?$') THEN CASE WHEN regexp_replace(phq8score, '^\s+|\s+$', '', 'g') LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) >= 17, false) AS eligible
    FROM record_export WHERE redcap_event_name = 'eligibility_screen_arm_1'
),
st AS (
    SELECT count(*) AS t, count(*) FILTER (WHERE eligible) AS e, count(*) FILTER (WHERE eligible AND coalesce(r01es_hispanic = '1', false)) AS h
    FROM s WHERE d BETWEEN DATE '2026-06-23' AND DATE '2026-06-30'
),
w AS (SELECT CAST(ceil((SELECT first(Target) FROM enrollment_targets WHERE Date = '1-Jun-26') / 4.0) AS BIGINT) AS wk)
SELECT * FROM (
    SELECT 1 AS position, 'Total Screenings (Past 7 Days)' AS Metric, CAST(t AS VARCHAR) AS Count FROM st
    UNION ALL SELECT 2, 'Eligible Participants', CAST(e AS VARCHAR) FROM st
    UNION ALL SELECT 3, 'Eligible Hispanic Participants', CAST(h AS VARCHAR) FROM st
    UNION ALL SELECT 4, 'Weekly Target (Monthly/4)', coalesce(CAST(wk AS VARCHAR), 'N/A') FROM w
    UNION ALL SELECT 5, 'vs Target', CASE WHEN wk IS NULL THEN 'N/A' WHEN e - wk >= 0 THEN '+' || CAST(e - wk AS VARCHAR) ELSE CAST(e - wk AS VARCHAR) END FROM st, w
)
)) AS row_count
UNION ALL
SELECT 'weekly_compliance' AS report, (SELECT count(*) FROM (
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
SELECT id, week, start, "end", sess_cnt, time_from_start, expect_cnt, late FROM weeks
)) AS row_count
UNION ALL
SELECT 'participant_summary' AS report, (SELECT count(*) FROM (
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
)
SELECT * FROM summary
)) AS row_count
UNION ALL
SELECT 'gamified_status' AS report, (SELECT count(*) FROM (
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
)
SELECT * FROM status
)) AS row_count
UNION ALL
SELECT 'session_compliance' AS report, (SELECT count(*) FROM (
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
)) AS row_count
UNION ALL
SELECT 'upcoming_followups' AS report, (SELECT count(*) FROM (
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
SELECT record_id, follow_up_type, strftime(w4, '%Y-%m-%d') AS w4_completion_date, strftime(due, '%Y-%m-%d') AS due_date, days_until_due,
    CASE WHEN days_until_due < 0 THEN 'Overdue by ' || CAST(-days_until_due AS VARCHAR) || ' days'
         WHEN days_until_due = 0 THEN 'Due Today' ELSE 'Due in ' || CAST(days_until_due AS VARCHAR) || ' days' END AS status
FROM up WHERE abs(days_until_due) <= 14
)) AS row_count
UNION ALL
SELECT 'demographic_profile' AS report, (SELECT count(*) FROM (
WITH s AS (SELECT * FROM record_export WHERE redcap_event_name = 'eligibility_screen_arm_1'),
fs AS (
    SELECT record_id, gender_identity, interview_age FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY export_pos) AS rn FROM s) WHERE rn = 1
),
fe AS (
    SELECT record_id, demo_ethnicity FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY export_pos) AS rn
        FROM record_export WHERE redcap_event_name = 'week_0_eligibility_arm_1') WHERE rn = 1
),
profile AS (
    SELECT s.export_pos, s.record_id,
        CASE WHEN s.raceid___7 = '1' THEN 'Unknown' WHEN s.raceid___6 = '1' THEN 'More than one race' WHEN s.raceid___5 = '1' THEN 'White' WHEN s.raceid___4 = '1' THEN 'Hawaiian' WHEN s.raceid___3 = '1' THEN 'Black' WHEN s.raceid___2 = '1' THEN 'Asian' WHEN s.raceid___1 = '1' THEN 'American Indian' ELSE 'Unknown' END AS race,
        CASE fe.demo_ethnicity WHEN '1' THEN 'Hispanic or Latino' WHEN '2' THEN 'Not Hispanic or Latino' ELSE 'Unknown' END AS ethnicity,
        CASE fs.gender_identity WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' ELSE 'Unknown' END AS sex,
        CAST(floor(datediff('day', CASE WHEN regexp_matches(fs.interview_age, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(fs.interview_age, 1, 10), '%Y-%m-%d') AS DATE) END, DATE '2026-06-30') / 365.25) AS BIGINT) AS age
    FROM s LEFT JOIN fs ON s.record_id = fs.record_id LEFT JOIN fe ON s.record_id = fe.record_id
)
SELECT * FROM profile
)) AS row_count
UNION ALL
SELECT 'demographic_summary' AS report, (SELECT count(*) FROM (
WITH s AS (SELECT * FROM record_export WHERE redcap_event_name = 'eligibility_screen_arm_1'),
fs AS (
    SELECT record_id, gender_identity, interview_age FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY export_pos) AS rn FROM s) WHERE rn = 1
),
fe AS (
    SELECT record_id, demo_ethnicity FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY export_pos) AS rn
        FROM record_export WHERE redcap_event_name = 'week_0_eligibility_arm_1') WHERE rn = 1
),
profile AS (
    SELECT s.export_pos, s.record_id,
        CASE WHEN s.raceid___7 = '1' THEN 'Unknown' WHEN s.raceid___6 = '1' THEN 'More than one race' WHEN s.raceid___5 = '1' THEN 'White' WHEN s.raceid___4 = '1' THEN 'Hawaiian' WHEN s.raceid___3 = '1' THEN 'Black' WHEN s.raceid___2 = '1' THEN 'Asian' WHEN s.raceid___1 = '1' THEN 'American Indian' ELSE 'Unknown' END AS race,
        CASE fe.demo_ethnicity WHEN '1' THEN 'Hispanic or Latino' WHEN '2' THEN 'Not Hispanic or Latino' ELSE 'Unknown' END AS ethnicity,
        CASE fs.gender_identity WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' ELSE 'Unknown' END AS sex,
        CAST(floor(datediff('day', CASE WHEN regexp_matches(fs.interview_age, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(fs.interview_age, 1, 10), '%Y-%m-%d') AS DATE) END, DATE '2026-06-30') / 365.25) AS BIGINT) AS age
    FROM s LEFT JOIN fs ON s.record_id = fs.record_id LEFT JOIN fe ON s.record_id = fe.record_id
),
st AS (SELECT count(*) AS n, count(age) AS k, avg(age) AS m, stddev_samp(age) AS sd, min(age) AS lo, max(age) AS hi FROM profile)
SELECT 'Total Participants' AS Metric, CAST(n AS VARCHAR) AS Value FROM st
UNION ALL
SELECT 'Age (years)', CASE WHEN k > 0 THEN printf('%.1f', m) || ' (SD=' ||
    CASE WHEN k >= 2 THEN printf('%.1f', sd) ELSE 'NA' END || '), Range: ' || CAST(lo AS VARCHAR) || '-' || CAST(hi AS VARCHAR)
    ELSE 'No data' END FROM st WHERE n > 0
)) AS row_count
UNION ALL
SELECT 'survey_completions' AS report, (SELECT count(*) FROM (
SELECT * FROM (
WITH inst AS (
    SELECT regexp_replace(field_name, '_(timestamp|complete)$', '') AS survey_instrument
    FROM data_dictionary WHERE regexp_matches(field_name, '_(timestamp|complete)$') GROUP BY 1
),
cells AS (
    UNPIVOT (SELECT export_pos, record_id, COLUMNS(lambda c: regexp_matches(c, '_(timestamp|complete)$')) FROM record_export)
    ON COLUMNS(* EXCLUDE (export_pos, record_id)) INTO NAME field VALUE v
)
SELECT r.export_pos, r.record_id, i.survey_instrument,
    coalesce((SELECT first(v) FROM cells c WHERE c.export_pos = r.export_pos AND c.field = i.survey_instrument || '_timestamp'), '') AS survey_timestamp,
    coalesce((SELECT first(v) FROM cells c WHERE c.export_pos = r.export_pos AND c.field = i.survey_instrument || '_complete'), '') AS survey_complete
FROM record_export r CROSS JOIN inst i
) WHERE survey_timestamp <> '' OR survey_complete <> ''
)) AS row_count
UNION ALL
SELECT 'recent_responses' AS report, (SELECT count(*) FROM (
WITH docs AS (SELECT fetch_id, "values" FROM sheet_grids WHERE tab_name = 'Form Responses 1'),
cells AS (
    SELECT fetch_id, CASE WHEN len("values"[1]) >= 1 THEN "values"[pos][1] END AS cell
    FROM docs, range(2, coalesce(len("values"), 0) + 1) t(pos)
),
parsed AS (SELECT fetch_id, CASE WHEN regexp_matches(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})') THEN try_strptime(
            regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 3) || '-' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 1), 2, '0') || '-' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 2), 2, '0') || ' ' ||
            lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 4), 2, '0') || ':' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 5), 2, '0') || ':' || lpad(regexp_extract(cell, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 6), 2, '0'), '%Y-%m-%d %H:%M:%S') END AS ts FROM cells),
agg AS (SELECT fetch_id, count(*) AS total_rows, count(*) FILTER (WHERE ts >= TIMESTAMP '2026-06-16 12:00:00') AS recent_count FROM parsed GROUP BY fetch_id)
SELECT d.fetch_id, coalesce(a.total_rows, 0) AS total_rows, coalesce(a.recent_count, 0) AS recent_count,
    coalesce(a.recent_count, 0) > 0 AS has_recent, DATE '2026-06-16' AS cutoff_date
FROM docs d LEFT JOIN agg a ON d.fetch_id = a.fetch_id
)) AS row_count
UNION ALL
SELECT 'appointment_schedule' AS report, (SELECT count(*) FROM (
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
),
att AS (
    SELECT p.fetch_id, CAST(i - 1 AS INTEGER) AS item_pos, j AS apos, p.items[i].attendees[j].email AS email, p.items[i].attendees[j].responseStatus AS rsvp
    FROM calendar_pages p, range(1, len(p.items) + 1) t(i), range(1, coalesce(len(p.items[i].attendees), 0) + 1) t2(j)
    WHERE p.calendar_id IN ('c_4be1d07a9f@group.calendar.example.org', 'c_91f3aa02ce@group.calendar.example.org')
),
clin AS (SELECT DISTINCT email, regexp_extract(display_name, '^\s*(\S*)', 1) AS first_name FROM staff_directory WHERE role = 'clinician'),
m AS (SELECT att.*, clin.first_name FROM att LEFT JOIN clin ON att.email = clin.email WHERE att.email IS NOT NULL),
c AS (SELECT fetch_id, item_pos, arg_max(first_name, apos) AS clinician FROM m WHERE first_name IS NOT NULL GROUP BY 1, 2),
r AS (
    SELECT fetch_id, item_pos, arg_max(coalesce(CASE rsvp WHEN 'accepted' THEN 'Yes' WHEN 'needsAction' THEN 'Pending' WHEN 'declined' THEN 'No'
        WHEN 'tentative' THEN 'Maybe' ELSE rsvp END, ''), apos) AS participant_accepted
    FROM m WHERE first_name IS NULL GROUP BY 1, 2
),
resolved AS (
    SELECT u.fetch_id, u.item_pos, c.clinician, coalesce(r.participant_accepted, '') AS participant_accepted
    FROM (SELECT p.fetch_id, CAST(i - 1 AS INTEGER) AS item_pos FROM calendar_pages p, range(1, len(p.items) + 1) t(i)
          WHERE p.calendar_id IN ('c_4be1d07a9f@group.calendar.example.org', 'c_91f3aa02ce@group.calendar.example.org')) u
    LEFT JOIN c ON u.fetch_id = c.fetch_id AND u.item_pos = c.item_pos
    LEFT JOIN r ON u.fetch_id = r.fetch_id AND u.item_pos = r.item_pos
),
a AS (
    SELECT appts.*, resolved.clinician AS att_clinician, resolved.participant_accepted,
        CASE WHEN start_date_time IS NOT NULL THEN try_strptime(substr(start_date_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS w,
        CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS all_day
    FROM appts LEFT JOIN resolved ON appts.fetch_id = resolved.fetch_id AND appts.item_pos = resolved.item_pos
),
b AS (
    SELECT *, CASE WHEN start_date_time IS NOT NULL THEN CAST(w AS DATE) ELSE all_day END AS day,
        CASE WHEN start_date_time IS NOT NULL THEN w ELSE CAST(all_day AS TIMESTAMP) END AS sort_ts,
        CASE WHEN start_date_time IS NOT NULL THEN strftime(w, '%I:%M %p') ELSE '(All Day)' END AS clock_text,
        trim(regexp_extract(summary, '(?s).*Clinician Follow-Up Interview:(.*)$', 1), E' \t\r\n') AS title_name,
        trim(regexp_extract(description, 'Which Session Event\?:\s*([^<\r\n]*)', 1), E' \t\r\n') AS kind
    FROM a
)
SELECT fetch_id, item_pos,
    CASE datediff('day', DATE '2026-06-30', day) WHEN 0 THEN 'Today ' || clock_text WHEN 1 THEN 'Tomorrow ' || clock_text
        ELSE ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dayofweek(day) + 1] || ' ' || strftime(day, '%m/%d') || ' ' || clock_text END AS Time,
    summary AS Event,
    coalesce(att_clinician, nullif(title_name, ''), 'TBD') AS Clinician,
    CASE WHEN coalesce(contains(summary, 'Clinician Follow-Up Interview'), false) THEN coalesce(nullif(kind, ''), 'Follow-Up Interview') ELSE 'Screening' END AS Session,
    coalesce(participant_accepted, '') AS Participant_Accepted,
    sort_ts AS SortDate,
    datediff('day', DATE '2026-06-30', day) = 0 AS IsToday
FROM b WHERE sort_ts IS NOT NULL
)) AS row_count
)
SELECT report, DATE '2026-06-30' AS as_of_date, 'ok' AS status, row_count, CAST(NULL AS VARCHAR) AS error,
    '2026-06-30 07:00 AM CDT' AS run_stamp
FROM counts

-- Each participant's first week-1, session-1 game by sheet row.
WITH g AS (
    SELECT referral_id AS id, sheet_row,
        CASE WHEN regexp_matches(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})') THEN try_strptime(
            regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 3) || '-' ||
            lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 1), 2, '0') || '-' ||
            lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 2), 2, '0') || ' ' ||
            lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 4), 2, '0') || ':' ||
            lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 5), 2, '0') || ':' ||
            lpad(regexp_extract(date_of_event_utc, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})', 6), 2, '0'),
            '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_matches(trim(week_no, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(week_no, E' \t\n\r') AS DOUBLE) END AS week,
        CASE WHEN regexp_matches(trim(session_no, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(session_no, E' \t\n\r') AS DOUBLE) END AS session
    FROM gameplay_log
    WHERE event_type = 'Gameplay'
      AND NOT coalesce(referral_id IN ('123456789', '12345678') OR lower(referral_id) LIKE '%test%', false)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY sheet_row) AS rn FROM g WHERE week = 1 AND session = 1
)
SELECT id, sheet_row, ts AS start_trial, ts + INTERVAL 7 DAY AS end_trial FROM ranked WHERE rn = 1

-- Full games (exactly 180 turns) of real participants.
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
)
SELECT sheet_row, id, ts, week, session FROM gp WHERE turns = 180

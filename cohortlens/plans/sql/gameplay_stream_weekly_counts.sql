-- The streamed weekly maxima equal the batch maxima over the whole sheet.
WITH g AS (
    SELECT referral_id AS id,
        CASE WHEN regexp_matches(trim(week_no, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(week_no, E' \t\n\r') AS DOUBLE) END AS week,
        CASE WHEN regexp_matches(trim(session_no, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(session_no, E' \t\n\r') AS DOUBLE) END AS session,
        CASE WHEN regexp_matches(trim(turns_completed, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(turns_completed, E' \t\n\r') AS DOUBLE) END AS turns
    FROM gameplay_log
    WHERE event_type = 'Gameplay'
      AND NOT coalesce(referral_id IN ('123456789', '12345678') OR lower(referral_id) LIKE '%test%', false)
)
SELECT id, week, max(session) AS sess_cnt
FROM g
WHERE turns = 180 AND week IS NOT NULL AND session IS NOT NULL
GROUP BY id, week

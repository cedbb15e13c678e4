-- Activity rows of real participants from both arms.
SELECT 'gamified' AS arm, referral_id AS id, sheet_row AS ref FROM gameplay_log
WHERE NOT coalesce(referral_id IN ('123456789', '12345678') OR lower(referral_id) LIKE '%test%', false)
UNION ALL
SELECT 'traditional' AS arm, subject_id AS id, CAST(NULL AS BIGINT) AS ref FROM portal_sessions
WHERE NOT coalesce(regexp_matches(subject_id, '(?i)test'), false)

-- Eligibility of every screening row.
WITH s AS (
    SELECT *, CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d, coalesce(r01es_commute = '1' AND r01es_local = '1' AND r01es_phone = '1' AND r01es_computer = '1' AND r01es_bpd = '0' AND r01es_psychotherapy = '0' AND r01es_druguse = '0' AND medchng = '0' AND r01es_medstop = '0' AND r01es_medstart = '0' AND (CASE WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(phq8score, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_matches(regexp_replace(phq8score, '^\s+|\s+$', '', 'g'), '(?i)^[+-]?inf(inity)?$') THEN CASE WHEN regexp_replace(phq8score, '^\s+|\s+$', '', 'g') LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) >= 17, false) AS eligible
    FROM record_export WHERE redcap_event_name = 'eligibility_screen_arm_1'
)
SELECT export_pos, record_id, eligible FROM s

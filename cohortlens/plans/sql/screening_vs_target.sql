-- Weekly screening funnel against this month's weekly target.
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

-- Total participants and the age summary line.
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

-- Frequencies of sex, race and ethnicity, percent of all participants.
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
n AS (SELECT count(*) AS n FROM profile),
long AS (
    SELECT 'sex' AS dimension, sex AS v FROM profile UNION ALL
    SELECT 'race', race FROM profile UNION ALL
    SELECT 'ethnicity', ethnicity FROM profile
),
c AS (SELECT dimension, v, count(*) AS k FROM long WHERE v IS NOT NULL AND v <> 'Unknown' GROUP BY 1, 2),
dims AS (SELECT * FROM (VALUES ('sex'), ('race'), ('ethnicity')) t(dimension))
SELECT dims.dimension, coalesce(c.v, 'No data') AS Category, CAST(coalesce(c.k, 0) AS BIGINT) AS Count,
    CASE WHEN c.v IS NULL THEN '' ELSE regexp_replace(printf('%.1f', round_even((c.k * 100.0 / n.n) * 10, 0) / 10), '\.0$', '') || '%' END AS Percentage
FROM dims LEFT JOIN c ON dims.dimension = c.dimension CROSS JOIN n

-- Participants per age band, empty bands included.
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
bands AS (SELECT * FROM (VALUES ('<18', 0, 18), ('18-24', 18, 25), ('25-34', 25, 35), ('35-44', 35, 45), ('45-54', 45, 55), ('55+', 55, 100)) t(Category, lo, hi)),
c AS (SELECT b.Category, count(p.age) AS k FROM bands b LEFT JOIN profile p ON p.age >= b.lo AND p.age < b.hi GROUP BY b.Category),
banded AS (SELECT sum(k) AS b FROM c)
SELECT Category, CAST(k AS BIGINT) AS Count, regexp_replace(printf('%.1f', round_even((k * 100.0 / n.n) * 10, 0) / 10), '\.0$', '') || '%' AS Percentage FROM c, n, banded WHERE banded.b > 0
UNION ALL
SELECT 'No data', CAST(0 AS BIGINT), '' FROM banded WHERE banded.b = 0

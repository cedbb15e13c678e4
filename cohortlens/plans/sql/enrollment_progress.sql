-- Enrollment against plan at 2026-06-30.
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

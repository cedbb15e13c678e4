-- Plan months up to June 2026 with actual enrollments by earliest date.
WITH enrolled AS (
    SELECT record_id, min(CASE WHEN regexp_matches(interview_date, '(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$') THEN CAST(try_strptime(substr(interview_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS earliest
    FROM record_export GROUP BY record_id
    HAVING bool_or(coalesce(guid IS NOT NULL AND guid NOT IN ('', 'NA'), false))
),
monthly AS (SELECT strftime(earliest, '%Y-%m') AS month_key, count(*) AS actual FROM enrolled WHERE earliest IS NOT NULL GROUP BY 1),
plan AS (SELECT CAST(date_trunc('month', try_strptime(Date, '%d-%b-%y')) AS DATE) AS month, Target FROM enrollment_targets),
j AS (
    SELECT strftime(p.month, '%Y-%m') AS month_key, p.month, p.Target, coalesce(m.actual, 0) AS actual
    FROM plan p LEFT JOIN monthly m ON strftime(p.month, '%Y-%m') = m.month_key
    WHERE p.month IS NOT NULL AND p.month <= DATE '2026-06-01'
)
SELECT month_key,
    ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'][month(month)] || ' ' || CAST(year(month) AS VARCHAR) AS Month,
    Target, CAST(actual AS BIGINT) AS Actual,
    CASE WHEN Target > 0 THEN regexp_replace(printf('%.1f', round_even(actual * 100.0 / Target * 10, 0) / 10), '\.0$', '') || '%' ELSE '0%' END AS Percent,
    CASE WHEN Target > 0 AND round_even(actual * 100.0 / Target * 10, 0) / 10 >= 80 THEN 'good'
         WHEN Target > 0 AND round_even(actual * 100.0 / Target * 10, 0) / 10 < 50 THEN 'poor' ELSE '' END AS flag
FROM j

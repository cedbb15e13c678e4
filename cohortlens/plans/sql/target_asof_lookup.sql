-- Backward as-of plan row for every day.
WITH plan AS (
    SELECT CAST(date_trunc('month', try_strptime(Date, '%d-%b-%y')) AS DATE) AS month, Target, Total FROM enrollment_targets
),
days AS (SELECT CAST(day AS DATE) AS day FROM range(DATE '2024-12-01', DATE '2027-02-01', INTERVAL 1 DAY) t(day)),
pick AS (
    SELECT d.day, p.month, p.Target, p.Total, row_number() OVER (PARTITION BY d.day ORDER BY p.month DESC) AS rn
    FROM days d LEFT JOIN plan p ON p.month <= d.day
)
SELECT day, CAST(coalesce(Target, 15) AS INTEGER) AS target, CAST(coalesce(Total, 600) AS INTEGER) AS total,
    CASE WHEN month IS NULL THEN 'default' WHEN month = date_trunc('month', day) THEN 'month' ELSE 'earlier' END AS source
FROM pick WHERE rn = 1

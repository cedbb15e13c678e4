-- The monthly plan with typed months.
SELECT CAST(date_trunc('month', try_strptime(Date, '%d-%b-%y')) AS DATE) AS month, Target AS target, Total AS total, Minority AS minority, Hispanic AS hispanic
FROM enrollment_targets

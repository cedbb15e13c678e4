-- This month's target, no fallback.
SELECT DATE '2026-06-01' AS month, (SELECT first(Target) FROM enrollment_targets WHERE Date = '1-Jun-26') AS target,
    CAST(ceil((SELECT first(Target) FROM enrollment_targets WHERE Date = '1-Jun-26') / 4.0) AS BIGINT) AS weekly_target

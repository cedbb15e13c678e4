-- Typed session rows, repeats kept.
SELECT subject_id, session, coalesce(
        CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(substr(start_time, 1, 16), '%Y-%m-%d %H:%M') END,
        CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2}') THEN try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') END) AS start_ts, coalesce(
        CASE WHEN regexp_matches(end_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_matches(end_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(substr(end_time, 1, 16), '%Y-%m-%d %H:%M') END,
        CASE WHEN regexp_matches(end_time, '^\d{4}-\d{2}-\d{2}') THEN try_strptime(substr(end_time, 1, 10), '%Y-%m-%d') END) AS end_ts, score, finished, test_data
FROM portal_sessions

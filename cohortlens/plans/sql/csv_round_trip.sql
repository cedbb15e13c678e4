-- Sessions after a CSV save and reload: text 'NA' comes back null.
SELECT nullif(subject_id, 'NA') AS subject_id, session, nullif(start_time, 'NA') AS start_time, nullif(end_time, 'NA') AS end_time,
    score, finished, nullif(test_data, 'NA') AS test_data
FROM portal_sessions

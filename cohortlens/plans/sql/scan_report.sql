SELECT report_row, record_id, redcap_event_name, interview_date, guid, baseline_survey_timestamp
FROM saved_reports
WHERE report_id = '2113'
  AND regexp_full_match(interview_date, '\d{4}-\d{2}-\d{2}([ T](.|\n)*)?')
  AND try_cast(left(interview_date, 10) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'

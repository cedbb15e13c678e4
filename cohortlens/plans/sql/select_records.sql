-- Enrollment-form fields of the week-0 event (enrollment_complete is not exported).
SELECT export_pos, record_id, coalesce(guid, '') AS guid, coalesce(demo_ethnicity, '') AS demo_ethnicity, '' AS enrollment_complete
FROM record_export WHERE redcap_event_name = 'week_0_eligibility_arm_1'

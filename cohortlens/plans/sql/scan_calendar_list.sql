-- Available calendars.
SELECT id, summary, kind FROM calendar_list

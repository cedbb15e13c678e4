-- Events of the two schedule calendars, repeats kept.
SELECT CAST(CASE calendar_id WHEN 'c_4be1d07a9f@group.calendar.example.org' THEN 1 ELSE 2 END AS INTEGER) AS source_pos,
    calendar_id, fetch_id, CAST(pos - 1 AS INTEGER) AS item_pos,
    items[pos].id AS id, items[pos].status AS status, items[pos].summary AS summary, items[pos].description AS description,
    items[pos]."start".dateTime AS start_date_time, items[pos]."start".date AS start_date
FROM calendar_pages, range(1, len(items) + 1) t(pos)
WHERE calendar_id IN ('c_4be1d07a9f@group.calendar.example.org', 'c_91f3aa02ce@group.calendar.example.org')

-- Clinician and participant RSVP per calendar event.
WITH att AS (
    SELECT p.fetch_id, CAST(i - 1 AS INTEGER) AS item_pos, j AS apos, p.items[i].attendees[j].email AS email, p.items[i].attendees[j].responseStatus AS rsvp
    FROM calendar_pages p, range(1, len(p.items) + 1) t(i), range(1, coalesce(len(p.items[i].attendees), 0) + 1) t2(j)
    WHERE p.calendar_id IN ('c_4be1d07a9f@group.calendar.example.org', 'c_91f3aa02ce@group.calendar.example.org')
),
clin AS (SELECT DISTINCT email, regexp_extract(display_name, '^\s*(\S*)', 1) AS first_name FROM staff_directory WHERE role = 'clinician'),
m AS (SELECT att.*, clin.first_name FROM att LEFT JOIN clin ON att.email = clin.email WHERE att.email IS NOT NULL),
c AS (SELECT fetch_id, item_pos, arg_max(first_name, apos) AS clinician FROM m WHERE first_name IS NOT NULL GROUP BY 1, 2),
r AS (
    SELECT fetch_id, item_pos, arg_max(coalesce(CASE rsvp WHEN 'accepted' THEN 'Yes' WHEN 'needsAction' THEN 'Pending' WHEN 'declined' THEN 'No'
        WHEN 'tentative' THEN 'Maybe' ELSE rsvp END, ''), apos) AS participant_accepted
    FROM m WHERE first_name IS NULL GROUP BY 1, 2
),
resolved AS (
    SELECT u.fetch_id, u.item_pos, c.clinician, coalesce(r.participant_accepted, '') AS participant_accepted
    FROM (SELECT p.fetch_id, CAST(i - 1 AS INTEGER) AS item_pos FROM calendar_pages p, range(1, len(p.items) + 1) t(i)
          WHERE p.calendar_id IN ('c_4be1d07a9f@group.calendar.example.org', 'c_91f3aa02ce@group.calendar.example.org')) u
    LEFT JOIN c ON u.fetch_id = c.fetch_id AND u.item_pos = c.item_pos
    LEFT JOIN r ON u.fetch_id = r.fetch_id AND u.item_pos = r.item_pos
)
SELECT * FROM resolved

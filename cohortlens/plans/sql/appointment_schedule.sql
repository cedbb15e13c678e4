-- The coming week's participant appointments, readable.
WITH u AS (
SELECT CAST(CASE calendar_id WHEN 'c_4be1d07a9f@group.calendar.example.org' THEN 1 ELSE 2 END AS INTEGER) AS source_pos,
    calendar_id, fetch_id, CAST(pos - 1 AS INTEGER) AS item_pos,
    items[pos].id AS id, items[pos].status AS status, items[pos].summary AS summary, items[pos].description AS description,
    items[pos]."start".dateTime AS start_date_time, items[pos]."start".date AS start_date
FROM calendar_pages, range(1, len(items) + 1) t(pos)
WHERE calendar_id IN ('c_4be1d07a9f@group.calendar.example.org', 'c_91f3aa02ce@group.calendar.example.org')
),
timed AS (
    SELECT *, CASE
        WHEN start_date_time IS NOT NULL THEN
            CASE WHEN regexp_matches(start_date_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') THEN
                CASE WHEN regexp_matches(start_date_time, '(Z|[+-]\d{2}:?\d{2})$') THEN timezone('UTC', TRY_CAST(start_date_time AS TIMESTAMPTZ))
                     ELSE TRY_CAST(start_date_time AS TIMESTAMP) END END
        ELSE CAST(try_strptime(start_date, '%Y-%m-%d') AS TIMESTAMP) END AS start_ts
    FROM u
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY calendar_id ORDER BY source_pos, fetch_id, item_pos) AS rn
        FROM timed WHERE start_ts BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-07-07 23:59:59')
    WHERE rn <= 100
),
appts AS (
    SELECT * FROM kept WHERE coalesce(contains(lower(summary), 'focus training session') OR contains(lower(summary), 'clinician follow-up interview'), false)
),
att AS (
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
),
a AS (
    SELECT appts.*, resolved.clinician AS att_clinician, resolved.participant_accepted,
        CASE WHEN start_date_time IS NOT NULL THEN try_strptime(substr(start_date_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS w,
        CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS all_day
    FROM appts LEFT JOIN resolved ON appts.fetch_id = resolved.fetch_id AND appts.item_pos = resolved.item_pos
),
b AS (
    SELECT *, CASE WHEN start_date_time IS NOT NULL THEN CAST(w AS DATE) ELSE all_day END AS day,
        CASE WHEN start_date_time IS NOT NULL THEN w ELSE CAST(all_day AS TIMESTAMP) END AS sort_ts,
        CASE WHEN start_date_time IS NOT NULL THEN strftime(w, '%I:%M %p') ELSE '(All Day)' END AS clock_text,
        trim(regexp_extract(summary, '(?s).*Clinician Follow-Up Interview:(.*)$', 1), E' \t\r\n') AS title_name,
        trim(regexp_extract(description, 'Which Session Event\?:\s*([^<\r\n]*)', 1), E' \t\r\n') AS kind
    FROM a
)
SELECT fetch_id, item_pos,
    CASE datediff('day', DATE '2026-06-30', day) WHEN 0 THEN 'Today ' || clock_text WHEN 1 THEN 'Tomorrow ' || clock_text
        ELSE ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dayofweek(day) + 1] || ' ' || strftime(day, '%m/%d') || ' ' || clock_text END AS Time,
    summary AS Event,
    coalesce(att_clinician, nullif(title_name, ''), 'TBD') AS Clinician,
    CASE WHEN coalesce(contains(summary, 'Clinician Follow-Up Interview'), false) THEN coalesce(nullif(kind, ''), 'Follow-Up Interview') ELSE 'Screening' END AS Session,
    coalesce(participant_accepted, '') AS Participant_Accepted,
    sort_ts AS SortDate,
    datediff('day', DATE '2026-06-30', day) = 0 AS IsToday
FROM b WHERE sort_ts IS NOT NULL

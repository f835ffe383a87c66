-- 2026-01-31T12:00Z as hh:mm AM/PM in every departure zone of bronze; unknown or null zones marked.
WITH z AS (SELECT DISTINCT departure.timezone AS zone FROM flight_records),
k AS (SELECT name FROM pg_timezone_names())
SELECT z.zone,
       coalesce(strftime(timezone(k.name, TIMESTAMPTZ '2026-01-31 12:00:00+00'), '%I:%M %p'), 'Invalid TZ') AS local_time
FROM z LEFT JOIN k ON k.name = z.zone

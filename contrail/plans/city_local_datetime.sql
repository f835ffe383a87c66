-- 2026-01-31T12:00Z as local date and time in each clock city's zone; NULL for unknown zones.
WITH k AS (SELECT name FROM pg_timezone_names())
SELECT c.city, c.zone,
       strftime(timezone(k.name, TIMESTAMPTZ '2026-01-31 12:00:00+00'), '%Y-%m-%d %H:%M:%S') AS local_datetime
FROM clock_cities c LEFT JOIN k ON k.name = c.zone

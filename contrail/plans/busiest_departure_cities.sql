-- The ten zone cities with most departures scheduled from 2026-01-19T00:00Z on.
SELECT split_part(dept_timezone, '/', 2) AS city, count(*) AS flight_count
FROM loaded_flights
WHERE dept_timezone LIKE '%/%'
  AND TRY_CAST(dept_scheduled AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-01-19 00:00:00+00'
GROUP BY 1
ORDER BY flight_count DESC, city ASC
LIMIT 10

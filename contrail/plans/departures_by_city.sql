-- Departures scheduled at or after one day before 2026-01-20T00:00Z, per zone city.
SELECT split_part(dept_timezone, '/', 2) AS city, count(*) AS flight_count
FROM loaded_flights
WHERE dept_timezone LIKE '%/%'
  AND TRY_CAST(dept_scheduled AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-01-19 00:00:00+00'
GROUP BY 1

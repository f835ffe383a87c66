-- Bronze records whose flight date is missing or not a real yyyy-MM-dd date.
SELECT landed_file, file_pos, flight_date,
       CASE WHEN flight_date IS NULL THEN 'missing_flight_date' ELSE 'invalid_flight_date' END AS reason
FROM flight_records
WHERE NOT coalesce(regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND TRY_CAST(flight_date AS DATE) IS NOT NULL, false)

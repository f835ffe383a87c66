-- The three busiest departure cities of every flight day.
WITH c AS (
  SELECT TRY_CAST(flight_date AS DATE) AS flight_date, split_part(dept_timezone, '/', 2) AS city,
         count(*) AS flight_count
  FROM loaded_flights
  WHERE dept_timezone LIKE '%/%'
    AND regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(flight_date AS DATE) IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY flight_date ORDER BY flight_count DESC, city ASC) AS rn
  FROM c
)
SELECT flight_date, CAST(rn AS INTEGER) AS rank, city, flight_count FROM r WHERE rn <= 3

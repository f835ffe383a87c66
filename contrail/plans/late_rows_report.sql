-- Bronze records dated on or before the latest gold date, per flight date.
WITH mark AS (
  SELECT max(CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(flight_date AS DATE) END) AS m
  FROM loaded_flights
), r AS (
  SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(flight_date AS DATE) END AS flight_date, landed_at
  FROM flight_records
)
SELECT flight_date, count(*) AS late_records, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM r WHERE flight_date <= (SELECT m FROM mark) GROUP BY 1

-- Distinct parseable bronze flight dates, their record counts and the earliest.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(flight_date AS DATE) END AS flight_date
  FROM flight_records
), c AS (
  SELECT flight_date, count(*) AS records FROM d WHERE flight_date IS NOT NULL GROUP BY 1
)
SELECT flight_date, records, flight_date = (SELECT min(flight_date) FROM c) AS is_earliest FROM c

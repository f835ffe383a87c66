-- The latest parseable gold flight date with its month and day.
WITH m AS (
  SELECT max(CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(flight_date AS DATE) END) AS max_date
  FROM loaded_flights
)
SELECT max_date, CAST(month(max_date) AS INTEGER) AS max_month, CAST(day(max_date) AS INTEGER) AS max_day FROM m

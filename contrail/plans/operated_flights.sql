-- Per day and operating carrier: records, codeshare copies among them, and distinct operated flights.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS d,
         flight.codeshared IS NOT NULL AS shared,
         CASE WHEN flight.codeshared IS NOT NULL THEN flight.codeshared.airline_iata ELSE airline.iata END AS operator_iata,
         CASE WHEN flight.codeshared IS NOT NULL THEN flight.codeshared.flight_number ELSE flight.number END AS number,
         departure.iata AS dep
  FROM flight_records
)
SELECT d AS flight_date, operator_iata, count(*) AS records, count(*) FILTER (WHERE shared) AS marketing_records,
       count(DISTINCT CASE WHEN number IS NOT NULL THEN row(number, dep) END) AS operated_flights
FROM r WHERE d IS NOT NULL AND operator_iata IS NOT NULL
GROUP BY 1, 2

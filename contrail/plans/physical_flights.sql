-- Codes of a flight day and departure airport that codeshare pairs connect, with the smallest as their common id.
WITH RECURSIVE named AS (
  SELECT flight_date, departure.iata AS dep_airport, flight.iata AS own, flight.codeshared.flight_iata AS operator
  FROM flight_records WHERE flight_date IS NOT NULL AND departure.iata IS NOT NULL
), codes AS (
  SELECT flight_date, dep_airport, code, CAST(sum(n) AS BIGINT) AS records
  FROM (SELECT flight_date, dep_airport, own AS code, 1 AS n FROM named UNION ALL SELECT flight_date, dep_airport, operator, 0 FROM named)
  WHERE code IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT DISTINCT flight_date, dep_airport, own AS a, operator AS b FROM named WHERE own <> operator
  UNION SELECT flight_date, dep_airport, operator, own FROM named WHERE own <> operator
), reach AS (
  SELECT flight_date, dep_airport, code AS a, code AS b FROM codes
  UNION SELECT r.flight_date, r.dep_airport, r.a, p.b
  FROM reach r JOIN pairs p ON r.flight_date = p.flight_date AND r.dep_airport = p.dep_airport AND r.b = p.a
), grouped AS (
  SELECT flight_date, dep_airport, a AS code, min(b) AS flight_id, count(*) AS codes FROM reach GROUP BY ALL
)
SELECT flight_date, dep_airport, code, flight_id, codes, records FROM grouped JOIN codes USING (flight_date, dep_airport, code)

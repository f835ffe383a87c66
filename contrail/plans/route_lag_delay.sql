-- For each route and day, the latest earlier day at least nine days back with a delay, and its mean.
WITH t AS (
  SELECT CASE WHEN dept_airport_iata IN ('None', 'nan', '') THEN NULL ELSE dept_airport_iata END AS dep_airport,
         CASE WHEN arr_airport_iata IN ('None', 'nan', '') THEN NULL ELSE arr_airport_iata END AS arr_airport,
         CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
         CASE WHEN regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(arr_delay AS DOUBLE)) THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay
  FROM loaded_flights
), d AS (
  SELECT dep_airport, arr_airport, flight_date, count(*) AS flights, avg(arr_delay) AS mean_delay,
         count(arr_delay) AS delays
  FROM t WHERE dep_airport IS NOT NULL AND arr_airport IS NOT NULL AND flight_date IS NOT NULL
  GROUP BY 1, 2, 3
), l AS (
  SELECT a.dep_airport, a.arr_airport, a.flight_date, a.flights,
         (SELECT max(b.flight_date) FROM d b
          WHERE b.dep_airport = a.dep_airport AND b.arr_airport = a.arr_airport AND b.delays > 0
            AND b.flight_date <= a.flight_date - INTERVAL 9 DAY) AS lag_date
  FROM d a
)
SELECT l.dep_airport, l.arr_airport, l.flight_date, l.flights, CAST(l.lag_date AS DATE) AS lag_date,
       d.mean_delay AS lag_mean_delay
FROM l LEFT JOIN d ON d.dep_airport = l.dep_airport AND d.arr_airport = l.arr_airport AND d.flight_date = l.lag_date

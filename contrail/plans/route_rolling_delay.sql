-- For each route and day d, the flights with a delay and their mean delay from d - 15 to d - 9.
WITH t AS (
  SELECT CASE WHEN dept_airport_iata IN ('None', 'nan', '') THEN NULL ELSE dept_airport_iata END AS dep_airport,
         CASE WHEN arr_airport_iata IN ('None', 'nan', '') THEN NULL ELSE arr_airport_iata END AS arr_airport,
         CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
         CASE WHEN regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(arr_delay AS DOUBLE)) THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay
  FROM loaded_flights
), v AS (
  SELECT * FROM t WHERE dep_airport IS NOT NULL AND arr_airport IS NOT NULL AND flight_date IS NOT NULL
), d AS (
  SELECT dep_airport, arr_airport, flight_date, count(*) AS flights FROM v GROUP BY 1, 2, 3
)
SELECT d.dep_airport, d.arr_airport, d.flight_date, d.flights,
       (SELECT count(v.arr_delay) FROM v WHERE v.dep_airport = d.dep_airport AND v.arr_airport = d.arr_airport
          AND v.flight_date BETWEEN d.flight_date - INTERVAL 15 DAY AND d.flight_date - INTERVAL 9 DAY) AS rolling_flights,
       (SELECT avg(v.arr_delay) FROM v WHERE v.dep_airport = d.dep_airport AND v.arr_airport = d.arr_airport
          AND v.flight_date BETWEEN d.flight_date - INTERVAL 15 DAY AND d.flight_date - INTERVAL 9 DAY) AS rolling_mean_delay
FROM d

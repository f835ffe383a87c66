-- Labelled gold flights with their route's lag mean (latest earlier day at least nine days back)
-- and rolling delay over days d - 15 to d - 9.
WITH t AS (
  SELECT CASE WHEN dept_airport_iata IN ('None', 'nan', '') THEN NULL ELSE dept_airport_iata END AS dep_airport,
         CASE WHEN arr_airport_iata IN ('None', 'nan', '') THEN NULL ELSE arr_airport_iata END AS arr_airport,
         CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
         CASE WHEN flight_number IN ('None', 'nan', '') THEN NULL ELSE flight_number END AS flight_number,
         CASE WHEN regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(arr_delay AS DOUBLE)) THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay
  FROM loaded_flights
), v AS (
  SELECT * FROM t WHERE dep_airport IS NOT NULL AND arr_airport IS NOT NULL AND flight_date IS NOT NULL
), d AS (
  SELECT dep_airport, arr_airport, flight_date, avg(arr_delay) AS mean_delay, count(arr_delay) AS delays
  FROM v GROUP BY 1, 2, 3
)
SELECT f.dep_airport, f.arr_airport, f.flight_date, f.flight_number, f.arr_delay,
       (SELECT d.mean_delay FROM d WHERE d.dep_airport = f.dep_airport AND d.arr_airport = f.arr_airport AND d.delays > 0
          AND d.flight_date <= f.flight_date - INTERVAL 9 DAY ORDER BY d.flight_date DESC LIMIT 1) AS lag_mean_delay,
       (SELECT count(v.arr_delay) FROM v WHERE v.dep_airport = f.dep_airport AND v.arr_airport = f.arr_airport
          AND v.flight_date BETWEEN f.flight_date - INTERVAL 15 DAY AND f.flight_date - INTERVAL 9 DAY) AS rolling_flights,
       (SELECT avg(v.arr_delay) FROM v WHERE v.dep_airport = f.dep_airport AND v.arr_airport = f.arr_airport
          AND v.flight_date BETWEEN f.flight_date - INTERVAL 15 DAY AND f.flight_date - INTERVAL 9 DAY) AS rolling_mean_delay
FROM v f WHERE f.arr_delay IS NOT NULL

-- Labelled cleaned model rows with the UTC clock text and hour of the scheduled departure and arrival.
WITH c AS (
  SELECT flight_date, airline_name AS airline, dept_airport_iata AS dep_airport, arr_airport_iata AS arr_airport,
         dept_timezone, arr_timezone, dept_scheduled, dept_estimated, arr_scheduled,
         CASE WHEN regexp_full_match(dept_airport_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(dept_airport_delay AS DOUBLE)) THEN TRY_CAST(dept_airport_delay AS DOUBLE) END AS dept_airport_delay,
         CASE WHEN regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(arr_delay AS DOUBLE)) THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay,
         month, day,
         timezone('UTC', CASE WHEN regexp_full_match(dept_scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
                              THEN TRY_CAST(dept_scheduled AS TIMESTAMPTZ) END) AS dep_utc,
         timezone('UTC', CASE WHEN regexp_full_match(arr_scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
                              THEN TRY_CAST(arr_scheduled AS TIMESTAMPTZ) END) AS arr_utc
  FROM loaded_flights
)
SELECT flight_date, airline, dep_airport, arr_airport, dept_timezone, arr_timezone, dept_scheduled, dept_estimated,
       arr_scheduled, dept_airport_delay, arr_delay, month, day,
       strftime(dep_utc, '%H:%M') AS dep_time, strftime(arr_utc, '%H:%M') AS arr_time,
       CAST(hour(dep_utc) AS INTEGER) AS dep_hour, CAST(hour(arr_utc) AS INTEGER) AS arr_hour
FROM c
WHERE arr_delay IS NOT NULL

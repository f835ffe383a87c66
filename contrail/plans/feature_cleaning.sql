-- Every gold row as the 13 model columns, both delays as DOUBLE (NULL unless finite decimal text).
SELECT flight_date, airline_name AS airline, dept_airport_iata AS dep_airport, arr_airport_iata AS arr_airport,
       dept_timezone, arr_timezone, dept_scheduled, dept_estimated, arr_scheduled,
       CASE WHEN regexp_full_match(dept_airport_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(dept_airport_delay AS DOUBLE)) THEN TRY_CAST(dept_airport_delay AS DOUBLE) END AS dept_airport_delay,
       CASE WHEN regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(arr_delay AS DOUBLE)) THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay,
       month, day
FROM loaded_flights

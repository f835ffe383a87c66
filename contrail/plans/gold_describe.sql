-- Columns of the typed gold table, with lower-case SQL type names and the partition columns.
SELECT column_name AS col_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'INTEGER' THEN 'int' END AS data_type,
       column_name IN ('year', 'month', 'day') AS is_partition
FROM (DESCRIBE WITH typed AS (
  SELECT
  CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
  CASE WHEN flight_status IN ('None', 'nan', '') THEN NULL ELSE flight_status END AS flight_status,
  CASE WHEN dept_airport IN ('None', 'nan', '') THEN NULL ELSE dept_airport END AS dept_airport,
  CASE WHEN dept_timezone IN ('None', 'nan', '') THEN NULL ELSE dept_timezone END AS dept_timezone,
  CASE WHEN dept_airport_iata IN ('None', 'nan', '') THEN NULL ELSE dept_airport_iata END AS dept_airport_iata,
  CASE WHEN dept_airport_icao IN ('None', 'nan', '') THEN NULL ELSE dept_airport_icao END AS dept_airport_icao,
  CASE WHEN dept_airport_term IN ('None', 'nan', '') THEN NULL ELSE dept_airport_term END AS dept_airport_term,
  CASE WHEN dept_airport_gate IN ('None', 'nan', '') THEN NULL ELSE dept_airport_gate END AS dept_airport_gate,
  CASE WHEN regexp_full_match(dept_airport_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(dept_airport_delay AS DOUBLE)) THEN TRY_CAST(dept_airport_delay AS DOUBLE) END AS dept_airport_delay,
  CASE WHEN regexp_full_match(dept_scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(dept_scheduled AS TIMESTAMPTZ) END AS dept_scheduled,
  CASE WHEN regexp_full_match(dept_estimated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(dept_estimated AS TIMESTAMPTZ) END AS dept_estimated,
  CASE WHEN regexp_full_match(dept_actual, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(dept_actual AS TIMESTAMPTZ) END AS dept_actual,
  CASE WHEN regexp_full_match(dept_est_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(dept_est_runway AS TIMESTAMPTZ) END AS dept_est_runway,
  CASE WHEN regexp_full_match(dept_act_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(dept_act_runway AS TIMESTAMPTZ) END AS dept_act_runway,
  CASE WHEN arr_airport IN ('None', 'nan', '') THEN NULL ELSE arr_airport END AS arr_airport,
  CASE WHEN arr_timezone IN ('None', 'nan', '') THEN NULL ELSE arr_timezone END AS arr_timezone,
  CASE WHEN arr_airport_iata IN ('None', 'nan', '') THEN NULL ELSE arr_airport_iata END AS arr_airport_iata,
  CASE WHEN arr_airport_icao IN ('None', 'nan', '') THEN NULL ELSE arr_airport_icao END AS arr_airport_icao,
  CASE WHEN arr_airport_term IN ('None', 'nan', '') THEN NULL ELSE arr_airport_term END AS arr_airport_term,
  CASE WHEN arr_airport_gate IN ('None', 'nan', '') THEN NULL ELSE arr_airport_gate END AS arr_airport_gate,
  CASE WHEN arr_baggage IN ('None', 'nan', '') THEN NULL ELSE arr_baggage END AS arr_baggage,
  CASE WHEN regexp_full_match(arr_scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arr_scheduled AS TIMESTAMPTZ) END AS arr_scheduled,
  CASE WHEN regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(arr_delay AS DOUBLE)) THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay,
  CASE WHEN regexp_full_match(arr_estimated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arr_estimated AS TIMESTAMPTZ) END AS arr_estimated,
  CASE WHEN regexp_full_match(arr_actual, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arr_actual AS TIMESTAMPTZ) END AS arr_actual,
  CASE WHEN regexp_full_match(arr_est_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arr_est_runway AS TIMESTAMPTZ) END AS arr_est_runway,
  CASE WHEN regexp_full_match(arr_act_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arr_act_runway AS TIMESTAMPTZ) END AS arr_act_runway,
  CASE WHEN airline_name IN ('None', 'nan', '') THEN NULL ELSE airline_name END AS airline_name,
  CASE WHEN airline_iata IN ('None', 'nan', '') THEN NULL ELSE airline_iata END AS airline_iata,
  CASE WHEN airline_icao IN ('None', 'nan', '') THEN NULL ELSE airline_icao END AS airline_icao,
  CASE WHEN flight_number IN ('None', 'nan', '') THEN NULL ELSE flight_number END AS flight_number,
  CASE WHEN flight_iata IN ('None', 'nan', '') THEN NULL ELSE flight_iata END AS flight_iata,
  CASE WHEN flight_icao IN ('None', 'nan', '') THEN NULL ELSE flight_icao END AS flight_icao,
  CASE WHEN aircraft_reg IN ('None', 'nan', '') THEN NULL ELSE aircraft_reg END AS aircraft_reg,
  CASE WHEN aircraft_iata IN ('None', 'nan', '') THEN NULL ELSE aircraft_iata END AS aircraft_iata,
  CASE WHEN aircraft_icao IN ('None', 'nan', '') THEN NULL ELSE aircraft_icao END AS aircraft_icao
  FROM loaded_flights
)
SELECT flight_date, flight_status, dept_airport, dept_timezone, dept_airport_iata, dept_airport_icao, dept_airport_term, dept_airport_gate, dept_airport_delay, dept_scheduled, dept_estimated, dept_actual, dept_est_runway, dept_act_runway, arr_airport, arr_timezone, arr_airport_iata, arr_airport_icao, arr_airport_term, arr_airport_gate, arr_baggage, arr_scheduled, arr_delay, arr_estimated, arr_actual, arr_est_runway, arr_act_runway, airline_name, airline_iata, airline_icao, flight_number, flight_iata, flight_icao, aircraft_reg, aircraft_iata, aircraft_icao,
  CAST(year(flight_date) AS INTEGER) AS year,
  CAST(month(flight_date) AS INTEGER) AS month,
  CAST(day(flight_date) AS INTEGER) AS day
FROM typed)

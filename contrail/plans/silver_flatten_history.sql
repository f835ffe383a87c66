-- Bronze records as typed flat flights, only those whose flight date is a real yyyy-MM-dd date.
WITH typed AS (
  SELECT
  CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
  CASE WHEN flight_status IN ('None', 'nan', '') THEN NULL ELSE flight_status END AS flight_status,
  CASE WHEN departure.airport IN ('None', 'nan', '') THEN NULL ELSE departure.airport END AS dept_airport,
  CASE WHEN departure.timezone IN ('None', 'nan', '') THEN NULL ELSE departure.timezone END AS dept_timezone,
  CASE WHEN departure.iata IN ('None', 'nan', '') THEN NULL ELSE departure.iata END AS dept_airport_iata,
  CASE WHEN departure.icao IN ('None', 'nan', '') THEN NULL ELSE departure.icao END AS dept_airport_icao,
  CASE WHEN departure.terminal IN ('None', 'nan', '') THEN NULL ELSE departure.terminal END AS dept_airport_term,
  CASE WHEN departure.gate IN ('None', 'nan', '') THEN NULL ELSE departure.gate END AS dept_airport_gate,
  CASE WHEN regexp_full_match(departure.delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(departure.delay AS DOUBLE)) THEN TRY_CAST(departure.delay AS DOUBLE) END AS dept_airport_delay,
  CASE WHEN regexp_full_match(departure.scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(departure.scheduled AS TIMESTAMPTZ) END AS dept_scheduled,
  CASE WHEN regexp_full_match(departure.estimated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(departure.estimated AS TIMESTAMPTZ) END AS dept_estimated,
  CASE WHEN regexp_full_match(departure.actual, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(departure.actual AS TIMESTAMPTZ) END AS dept_actual,
  CASE WHEN regexp_full_match(departure.estimated_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(departure.estimated_runway AS TIMESTAMPTZ) END AS dept_est_runway,
  CASE WHEN regexp_full_match(departure.actual_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(departure.actual_runway AS TIMESTAMPTZ) END AS dept_act_runway,
  CASE WHEN arrival.airport IN ('None', 'nan', '') THEN NULL ELSE arrival.airport END AS arr_airport,
  CASE WHEN arrival.timezone IN ('None', 'nan', '') THEN NULL ELSE arrival.timezone END AS arr_timezone,
  CASE WHEN arrival.iata IN ('None', 'nan', '') THEN NULL ELSE arrival.iata END AS arr_airport_iata,
  CASE WHEN arrival.icao IN ('None', 'nan', '') THEN NULL ELSE arrival.icao END AS arr_airport_icao,
  CASE WHEN arrival.terminal IN ('None', 'nan', '') THEN NULL ELSE arrival.terminal END AS arr_airport_term,
  CASE WHEN arrival.gate IN ('None', 'nan', '') THEN NULL ELSE arrival.gate END AS arr_airport_gate,
  CASE WHEN arrival.baggage IN ('None', 'nan', '') THEN NULL ELSE arrival.baggage END AS arr_baggage,
  CASE WHEN regexp_full_match(arrival.scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arrival.scheduled AS TIMESTAMPTZ) END AS arr_scheduled,
  CASE WHEN regexp_full_match(arrival.delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(arrival.delay AS DOUBLE)) THEN TRY_CAST(arrival.delay AS DOUBLE) END AS arr_delay,
  CASE WHEN regexp_full_match(arrival.estimated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arrival.estimated AS TIMESTAMPTZ) END AS arr_estimated,
  CASE WHEN regexp_full_match(arrival.actual, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arrival.actual AS TIMESTAMPTZ) END AS arr_actual,
  CASE WHEN regexp_full_match(arrival.estimated_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arrival.estimated_runway AS TIMESTAMPTZ) END AS arr_est_runway,
  CASE WHEN regexp_full_match(arrival.actual_runway, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(arrival.actual_runway AS TIMESTAMPTZ) END AS arr_act_runway,
  CASE WHEN airline.name IN ('None', 'nan', '') THEN NULL ELSE airline.name END AS airline_name,
  CASE WHEN airline.iata IN ('None', 'nan', '') THEN NULL ELSE airline.iata END AS airline_iata,
  CASE WHEN airline.icao IN ('None', 'nan', '') THEN NULL ELSE airline.icao END AS airline_icao,
  CASE WHEN flight.number IN ('None', 'nan', '') THEN NULL ELSE flight.number END AS flight_number,
  CASE WHEN flight.iata IN ('None', 'nan', '') THEN NULL ELSE flight.iata END AS flight_iata,
  CASE WHEN flight.icao IN ('None', 'nan', '') THEN NULL ELSE flight.icao END AS flight_icao,
  CASE WHEN aircraft.registration IN ('None', 'nan', '') THEN NULL ELSE aircraft.registration END AS aircraft_reg,
  CASE WHEN aircraft.iata IN ('None', 'nan', '') THEN NULL ELSE aircraft.iata END AS aircraft_iata,
  CASE WHEN aircraft.icao IN ('None', 'nan', '') THEN NULL ELSE aircraft.icao END AS aircraft_icao
  FROM flight_records
)
SELECT flight_date, flight_status, dept_airport, dept_timezone, dept_airport_iata, dept_airport_icao, dept_airport_term, dept_airport_gate, dept_airport_delay, dept_scheduled, dept_estimated, dept_actual, dept_est_runway, dept_act_runway, arr_airport, arr_timezone, arr_airport_iata, arr_airport_icao, arr_airport_term, arr_airport_gate, arr_baggage, arr_scheduled, arr_delay, arr_estimated, arr_actual, arr_est_runway, arr_act_runway, airline_name, airline_iata, airline_icao, flight_number, flight_iata, flight_icao, aircraft_reg, aircraft_iata, aircraft_icao,
  CAST(year(flight_date) AS INTEGER) AS year,
  CAST(month(flight_date) AS INTEGER) AS month,
  CAST(day(flight_date) AS INTEGER) AS day
FROM typed
WHERE flight_date IS NOT NULL

-- Flights of valid history pages, typed, dated after the latest gold date; republished pages count again.
WITH m AS (
  SELECT msg_id, value FROM flight_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
), e AS (
  SELECT msg_id, json_extract(value, '$.data[' || i || ']') AS r
  FROM m, range(CAST(json_array_length(value, '$.data') AS BIGINT)) AS t(i)
), typed AS (
  SELECT
  CASE WHEN regexp_full_match(json_extract_string(r, '$.flight_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(r, '$.flight_date') AS DATE) END AS flight_date,
  CASE WHEN json_extract_string(r, '$.flight_status') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.flight_status') END AS flight_status,
  CASE WHEN json_extract_string(r, '$.departure.airport') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.departure.airport') END AS dept_airport,
  CASE WHEN json_extract_string(r, '$.departure.timezone') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.departure.timezone') END AS dept_timezone,
  CASE WHEN json_extract_string(r, '$.departure.iata') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.departure.iata') END AS dept_airport_iata,
  CASE WHEN json_extract_string(r, '$.departure.icao') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.departure.icao') END AS dept_airport_icao,
  CASE WHEN json_extract_string(r, '$.departure.terminal') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.departure.terminal') END AS dept_airport_term,
  CASE WHEN json_extract_string(r, '$.departure.gate') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.departure.gate') END AS dept_airport_gate,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.departure.delay'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(r, '$.departure.delay') AS DOUBLE)) THEN TRY_CAST(json_extract_string(r, '$.departure.delay') AS DOUBLE) END AS dept_airport_delay,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.departure.scheduled'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.departure.scheduled') AS TIMESTAMPTZ) END AS dept_scheduled,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.departure.estimated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.departure.estimated') AS TIMESTAMPTZ) END AS dept_estimated,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.departure.actual'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.departure.actual') AS TIMESTAMPTZ) END AS dept_actual,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.departure.estimated_runway'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.departure.estimated_runway') AS TIMESTAMPTZ) END AS dept_est_runway,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.departure.actual_runway'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.departure.actual_runway') AS TIMESTAMPTZ) END AS dept_act_runway,
  CASE WHEN json_extract_string(r, '$.arrival.airport') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.arrival.airport') END AS arr_airport,
  CASE WHEN json_extract_string(r, '$.arrival.timezone') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.arrival.timezone') END AS arr_timezone,
  CASE WHEN json_extract_string(r, '$.arrival.iata') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.arrival.iata') END AS arr_airport_iata,
  CASE WHEN json_extract_string(r, '$.arrival.icao') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.arrival.icao') END AS arr_airport_icao,
  CASE WHEN json_extract_string(r, '$.arrival.terminal') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.arrival.terminal') END AS arr_airport_term,
  CASE WHEN json_extract_string(r, '$.arrival.gate') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.arrival.gate') END AS arr_airport_gate,
  CASE WHEN json_extract_string(r, '$.arrival.baggage') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.arrival.baggage') END AS arr_baggage,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.arrival.scheduled'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.arrival.scheduled') AS TIMESTAMPTZ) END AS arr_scheduled,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.arrival.delay'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(r, '$.arrival.delay') AS DOUBLE)) THEN TRY_CAST(json_extract_string(r, '$.arrival.delay') AS DOUBLE) END AS arr_delay,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.arrival.estimated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.arrival.estimated') AS TIMESTAMPTZ) END AS arr_estimated,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.arrival.actual'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.arrival.actual') AS TIMESTAMPTZ) END AS arr_actual,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.arrival.estimated_runway'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.arrival.estimated_runway') AS TIMESTAMPTZ) END AS arr_est_runway,
  CASE WHEN regexp_full_match(json_extract_string(r, '$.arrival.actual_runway'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)') THEN TRY_CAST(json_extract_string(r, '$.arrival.actual_runway') AS TIMESTAMPTZ) END AS arr_act_runway,
  CASE WHEN json_extract_string(r, '$.airline.name') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.airline.name') END AS airline_name,
  CASE WHEN json_extract_string(r, '$.airline.iata') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.airline.iata') END AS airline_iata,
  CASE WHEN json_extract_string(r, '$.airline.icao') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.airline.icao') END AS airline_icao,
  CASE WHEN json_extract_string(r, '$.flight.number') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.flight.number') END AS flight_number,
  CASE WHEN json_extract_string(r, '$.flight.iata') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.flight.iata') END AS flight_iata,
  CASE WHEN json_extract_string(r, '$.flight.icao') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.flight.icao') END AS flight_icao,
  CASE WHEN json_extract_string(r, '$.aircraft.registration') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.aircraft.registration') END AS aircraft_reg,
  CASE WHEN json_extract_string(r, '$.aircraft.iata') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.aircraft.iata') END AS aircraft_iata,
  CASE WHEN json_extract_string(r, '$.aircraft.icao') IN ('None', 'nan', '') THEN NULL ELSE json_extract_string(r, '$.aircraft.icao') END AS aircraft_icao
  FROM e
), old AS (
WITH typed AS (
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
FROM typed
)
SELECT flight_date, flight_status, dept_airport, dept_timezone, dept_airport_iata, dept_airport_icao, dept_airport_term, dept_airport_gate, dept_airport_delay, dept_scheduled, dept_estimated, dept_actual, dept_est_runway, dept_act_runway, arr_airport, arr_timezone, arr_airport_iata, arr_airport_icao, arr_airport_term, arr_airport_gate, arr_baggage, arr_scheduled, arr_delay, arr_estimated, arr_actual, arr_est_runway, arr_act_runway, airline_name, airline_iata, airline_icao, flight_number, flight_iata, flight_icao, aircraft_reg, aircraft_iata, aircraft_icao,
  CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month, CAST(day(flight_date) AS INTEGER) AS day
FROM typed
WHERE flight_date > (SELECT max(flight_date) FROM old)

-- Each nested bronze record as the 36 flat text columns, text as given.
SELECT landed_file, file_pos,
  flight_date AS flight_date,
  flight_status AS flight_status,
  departure.airport AS dept_airport,
  departure.timezone AS dept_timezone,
  departure.iata AS dept_airport_iata,
  departure.icao AS dept_airport_icao,
  departure.terminal AS dept_airport_term,
  departure.gate AS dept_airport_gate,
  departure.delay AS dept_airport_delay,
  departure.scheduled AS dept_scheduled,
  departure.estimated AS dept_estimated,
  departure.actual AS dept_actual,
  departure.estimated_runway AS dept_est_runway,
  departure.actual_runway AS dept_act_runway,
  arrival.airport AS arr_airport,
  arrival.timezone AS arr_timezone,
  arrival.iata AS arr_airport_iata,
  arrival.icao AS arr_airport_icao,
  arrival.terminal AS arr_airport_term,
  arrival.gate AS arr_airport_gate,
  arrival.baggage AS arr_baggage,
  arrival.scheduled AS arr_scheduled,
  arrival.delay AS arr_delay,
  arrival.estimated AS arr_estimated,
  arrival.actual AS arr_actual,
  arrival.estimated_runway AS arr_est_runway,
  arrival.actual_runway AS arr_act_runway,
  airline.name AS airline_name,
  airline.iata AS airline_iata,
  airline.icao AS airline_icao,
  flight.number AS flight_number,
  flight.iata AS flight_iata,
  flight.icao AS flight_icao,
  aircraft.registration AS aircraft_reg,
  aircraft.iata AS aircraft_iata,
  aircraft.icao AS aircraft_icao
FROM flight_records

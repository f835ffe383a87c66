-- Every leg that an aircraft flew, with its rotation and the delay that its previous leg brought.
WITH typed AS (
  SELECT aircraft.registration AS aircraft_reg, landed_at, landed_file, file_pos,
         CASE WHEN departure.iata IN ('None', 'nan', '') THEN NULL ELSE departure.iata END AS dept_airport_iata,
         CASE WHEN arrival.iata IN ('None', 'nan', '') THEN NULL ELSE arrival.iata END AS arr_airport_iata,
         TRY_CAST(arrival.delay AS DOUBLE) AS arr_delay, lower(coalesce(flight_status, '')) AS status,
         TRY_CAST(departure.scheduled AS TIMESTAMPTZ) AS dept_scheduled, TRY_CAST(arrival.scheduled AS TIMESTAMPTZ) AS arr_scheduled
  FROM flight_records WHERE aircraft.registration NOT IN ('None', 'nan', '')
), newest AS (
  SELECT * FROM typed WHERE dept_scheduled IS NOT NULL AND arr_scheduled IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY aircraft_reg, dept_scheduled ORDER BY landed_at DESC, landed_file DESC, file_pos DESC) = 1
), linked AS (
  SELECT *, lag(arr_delay) OVER w AS before,
         coalesce(dept_scheduled <= lag(arr_scheduled) OVER w + INTERVAL 24 HOUR, false) AS goes_on
  FROM newest WHERE status <> 'cancelled' WINDOW w AS (PARTITION BY aircraft_reg ORDER BY dept_scheduled)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY aircraft_reg ORDER BY dept_scheduled) AS rotation FROM linked
)
SELECT aircraft_reg, dept_scheduled, dept_airport_iata, arr_airport_iata, arr_delay,
       min(dept_scheduled) OVER (PARTITION BY aircraft_reg, rotation) AS rotation_start,
       CAST(row_number() OVER (PARTITION BY aircraft_reg, rotation ORDER BY dept_scheduled) AS INTEGER) AS leg_no,
       CASE WHEN goes_on THEN before END AS incoming_delay
FROM numbered

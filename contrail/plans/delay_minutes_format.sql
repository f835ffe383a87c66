-- Every distinct finite gold arrival delay, formatted as minutes, hours and a label.
WITH d AS (
  SELECT DISTINCT TRY_CAST(arr_delay AS DOUBLE) AS arr_delay FROM loaded_flights
  WHERE regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(arr_delay AS DOUBLE))
), m AS (
  SELECT arr_delay, round(arr_delay, 1) AS delay_mins FROM d
), p AS (
  SELECT arr_delay, delay_mins,
         CAST(floor(abs(delay_mins) / 60) AS BIGINT) AS delay_hours,
         CAST(floor(abs(delay_mins) % 60) AS BIGINT) AS delay_minutes
  FROM m
)
SELECT arr_delay, delay_mins, delay_hours, delay_minutes,
       (CASE WHEN delay_mins < 0 THEN '-' ELSE '' END) || CAST(delay_hours AS VARCHAR) || 'h '
         || lpad(CAST(delay_minutes AS VARCHAR), 2, '0') AS delay_hhmm
FROM p

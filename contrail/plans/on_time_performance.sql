-- Per airline and month of typed gold: labelled flights, mean arrival delay, share at most 15 minutes late.
WITH t AS (
  SELECT CASE WHEN airline_name IN ('None', 'nan', '') THEN NULL ELSE nullif(lower(trim(airline_name)), '') END AS airline,
         CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END AS d,
         CASE WHEN regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(arr_delay AS DOUBLE)) THEN TRY_CAST(arr_delay AS DOUBLE) END AS delay
  FROM loaded_flights
)
SELECT airline, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS flights,
       avg(delay) AS mean_arr_delay, avg(CASE WHEN delay <= 15 THEN 1.0 ELSE 0.0 END) AS on_time_share
FROM t WHERE delay IS NOT NULL AND airline IS NOT NULL AND d IS NOT NULL
GROUP BY 1, 2, 3

-- Departure delay as a predictor of arrival delay: n, RMSE, MAE and R².
WITH p AS (
  SELECT TRY_CAST(dept_airport_delay AS DOUBLE) AS pred, TRY_CAST(arr_delay AS DOUBLE) AS label
  FROM loaded_flights
  WHERE regexp_full_match(dept_airport_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(dept_airport_delay AS DOUBLE))
    AND regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(arr_delay AS DOUBLE))
)
SELECT count(*) AS n,
       sqrt(avg((pred - label) * (pred - label))) AS rmse,
       avg(abs(pred - label)) AS mae,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg((pred - label) * (pred - label)) / var_pop(label) END AS r2
FROM p

-- Each lower-cased airline and airport value of labelled gold rows with its frequency index.
WITH l AS (
  SELECT * FROM loaded_flights
  WHERE regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(arr_delay AS DOUBLE))
), s AS (
  SELECT 'airline' AS feature, lower(nullif(airline_name, 'None')) AS value FROM l
  UNION ALL SELECT 'dep_airport', lower(nullif(dept_airport_iata, 'None')) FROM l
  UNION ALL SELECT 'arr_airport', lower(nullif(arr_airport_iata, 'None')) FROM l
), c AS (
  SELECT feature, value, count(*) AS rows FROM s WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT feature, value, rows,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx
FROM c

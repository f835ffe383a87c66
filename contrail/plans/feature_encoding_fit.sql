-- Labelled rows as one-hot airline, departure and arrival blocks (vocabularies by falling frequency,
-- ties by value) followed by month, day and the two UTC hours, NULL as NaN.
WITH l AS (
  SELECT lower(nullif(airline_name, 'None')) AS airline, lower(nullif(dept_airport_iata, 'None')) AS dep,
         lower(nullif(arr_airport_iata, 'None')) AS arr, month, day,
         timezone('UTC', CASE WHEN regexp_full_match(dept_scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
                              THEN TRY_CAST(dept_scheduled AS TIMESTAMPTZ) END) AS dep_utc,
         timezone('UTC', CASE WHEN regexp_full_match(arr_scheduled, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
                              THEN TRY_CAST(arr_scheduled AS TIMESTAMPTZ) END) AS arr_utc,
         TRY_CAST(arr_delay AS DOUBLE) AS label
  FROM loaded_flights
  WHERE regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(arr_delay AS DOUBLE))
), va AS (
  SELECT value, row_number() OVER (ORDER BY rows DESC, value) - 1 AS idx
  FROM (SELECT airline AS value, count(*) AS rows FROM l WHERE airline IS NOT NULL GROUP BY 1)
), vd AS (
  SELECT value, row_number() OVER (ORDER BY rows DESC, value) - 1 AS idx
  FROM (SELECT dep AS value, count(*) AS rows FROM l WHERE dep IS NOT NULL GROUP BY 1)
), vr AS (
  SELECT value, row_number() OVER (ORDER BY rows DESC, value) - 1 AS idx
  FROM (SELECT arr AS value, count(*) AS rows FROM l WHERE arr IS NOT NULL GROUP BY 1)
), k AS (
  SELECT airline, dep, arr, month, day, hour(dep_utc) AS dep_hour, hour(arr_utc) AS arr_hour, label FROM l
)
SELECT list_concat(list_concat(list_concat(
         list_transform(range((SELECT count(*) FROM va)), lambda i: CASE WHEN i = va.idx THEN 1.0 ELSE 0.0 END),
         list_transform(range((SELECT count(*) FROM vd)), lambda i: CASE WHEN i = vd.idx THEN 1.0 ELSE 0.0 END)),
         list_transform(range((SELECT count(*) FROM vr)), lambda i: CASE WHEN i = vr.idx THEN 1.0 ELSE 0.0 END)),
         [coalesce(CAST(k.month AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(k.day AS DOUBLE), 'NaN'::DOUBLE),
          coalesce(CAST(k.dep_hour AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(k.arr_hour AS DOUBLE), 'NaN'::DOUBLE)]) AS features, k.label AS arr_delay
FROM k
LEFT JOIN va ON va.value = k.airline LEFT JOIN vd ON vd.value = k.dep LEFT JOIN vr ON vr.value = k.arr

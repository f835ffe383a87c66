-- Gold rows per date before and after the dates of late bronze rows are replaced by those rows.
WITH g AS (
  SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(flight_date AS DATE) END AS flight_date FROM loaded_flights
), r AS (
  SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(flight_date AS DATE) END AS flight_date FROM flight_records
), before AS (
  SELECT flight_date, count(*) AS n FROM g WHERE flight_date IS NOT NULL GROUP BY 1
), late AS (
  SELECT flight_date, count(*) AS n FROM r WHERE flight_date <= (SELECT max(flight_date) FROM g) GROUP BY 1
)
SELECT flight_date, coalesce(before.n, 0) AS rows_before, coalesce(late.n, before.n) AS rows_after,
       late.n IS NOT NULL AS replaced
FROM before FULL JOIN late USING (flight_date)

-- Bronze records as history pages of 1,000 per flight date text, in (landed_file, file_pos) order.
WITH r AS (
  SELECT flight_date,
         row_number() OVER (PARTITION BY flight_date ORDER BY landed_file, file_pos) - 1 AS pos,
         count(*) OVER (PARTITION BY flight_date) AS total,
         landed_file, file_pos,
         {'flight_date': flight_date, 'flight_status': flight_status, 'departure': departure, 'arrival': arrival,
          'airline': airline, 'flight': flight, 'aircraft': aircraft} AS rec
  FROM flight_records
), p AS (
  SELECT flight_date, CAST(floor(pos / 1000) * 1000 AS BIGINT) AS page_offset, max(total) AS total,
         count(*) AS cnt, list(rec ORDER BY landed_file, file_pos) AS data
  FROM r GROUP BY 1, 2
)
SELECT flight_date, page_offset,
       CAST(to_json({'pagination': {'limit': 1000, 'offset': page_offset, 'count': cnt, 'total': total}, 'data': data}) AS VARCHAR) AS value
FROM p

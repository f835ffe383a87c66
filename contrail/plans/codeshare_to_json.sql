-- Each bronze record's codeshare object as JSON, NULL when it or its flight object is absent.
SELECT landed_file, file_pos,
       CASE WHEN flight IS NULL OR flight.codeshared IS NULL THEN NULL ELSE CAST(to_json(flight.codeshared) AS VARCHAR) END AS codeshared
FROM flight_records

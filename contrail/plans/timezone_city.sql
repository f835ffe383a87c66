-- Every distinct departure zone with its second '/'-separated segment.
SELECT zone, CASE WHEN zone LIKE '%/%' THEN split_part(zone, '/', 2) END AS city
FROM (SELECT DISTINCT dept_timezone AS zone FROM loaded_flights)

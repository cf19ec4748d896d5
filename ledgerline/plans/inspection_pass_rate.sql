-- First-inspection pass rate per machine, station and day: each board's first record per station.
WITH firsts AS (
  SELECT * FROM (
    SELECT sn, STATION, MACHINE, INSPECT_TIME, INSP_ID, RESULT,
           row_number() OVER (PARTITION BY sn, STATION ORDER BY INSPECT_TIME, INSP_ID, MACHINE, RESULT) AS rn
    FROM inspection WHERE sn IS NOT NULL
  ) WHERE rn = 1
)
SELECT MACHINE, STATION, CAST(INSPECT_TIME AS DATE) AS day, count(*) AS boards,
       count(*) FILTER (WHERE upper(RESULT) = 'PASS') AS first_pass,
       count(*) FILTER (WHERE upper(RESULT) = 'PASS') / count(*) AS pass_rate
FROM firsts GROUP BY ALL

-- Labelled SPI feature vectors (1 for a pass in any case, else 0).
SELECT CAST(CASE WHEN upper(RESULT) = 'PASS' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       list_transform(string_split_regex(trim(READINGS), ' +'), lambda p: CAST(p AS DOUBLE)) AS features
FROM inspection
WHERE STATION = 'SPI'
  AND regexp_full_match(READINGS, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) +[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) +[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')

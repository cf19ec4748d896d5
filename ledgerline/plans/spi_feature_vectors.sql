-- Well-formed SPI readings as (volume, area, height).
SELECT INSP_ID, list_transform(string_split_regex(trim(READINGS), ' +'), lambda p: CAST(p AS DOUBLE)) AS features
FROM inspection
WHERE STATION = 'SPI'
  AND regexp_full_match(READINGS, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) +[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) +[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')

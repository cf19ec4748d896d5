-- Count, mean, sample standard deviation, min and max of each text measure read as a number.
WITH v AS (
  SELECT 'QTY' AS "column", QTY AS x FROM tml_dtl
  UNION ALL SELECT 'F_AMOUNT', F_AMOUNT FROM tml_dtl
  UNION ALL SELECT 'DEDUCT_AMOUNT', DEDUCT_AMOUNT FROM tml_dtl
), n AS (
  SELECT "column", CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN TRY_CAST(trim(x) AS DOUBLE) END AS x FROM v
)
SELECT "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM n GROUP BY "column"

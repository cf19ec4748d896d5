-- Sale lines whose quantity, read as a number, lies between 10 and 20 inclusive.
SELECT TML_LINE_ID, ITEM_NUM_ID, qty FROM (
  SELECT TML_LINE_ID, ITEM_NUM_ID,
         CASE WHEN regexp_full_match(QTY, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN TRY_CAST(trim(QTY) AS DOUBLE) END AS qty
  FROM tml_dtl
) WHERE qty BETWEEN 10 AND 20

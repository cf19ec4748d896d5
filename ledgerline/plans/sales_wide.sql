-- One row per header (with store) x line (with product) x header x payment (with type) of an order.
WITH hdr AS (
  SELECT CAST(TML_NUM_ID AS VARCHAR) AS k, CAST(SUB_UNIT_NUM_ID AS VARCHAR) AS s FROM tml_hdr
  WHERE DATA_SIGN IS NOT NULL AND coalesce(TRY_CAST(trim(DATA_SIGN) AS DOUBLE) = 1, false) = false
), store AS (
  SELECT CAST(SUB_UNIT_NUM_ID AS VARCHAR) AS s, coalesce(SUB_UNIT_NAME, 'null') AS SUB_UNIT_NAME FROM sub_unit
  WHERE DATA_SIGN IS NOT NULL AND coalesce(TRY_CAST(trim(DATA_SIGN) AS DOUBLE) = 1, false) = false
), line AS (
  SELECT CAST(TML_NUM_ID AS VARCHAR) AS k, CAST(ITEM_NUM_ID AS VARCHAR) AS ITEM_NUM_ID, coalesce(ITEM_NAME, 'null') AS ITEM_NAME FROM tml_dtl
  WHERE DATA_SIGN IS NOT NULL AND coalesce(TRY_CAST(trim(DATA_SIGN) AS DOUBLE) = 1, false) = false
), product AS (
  SELECT CAST(ITEM_NUM_ID AS VARCHAR) AS ITEM_NUM_ID, coalesce(PTY_NUM_3, 'null') AS PTY_NUM_3 FROM product_basic
  WHERE DATA_SIGN IS NOT NULL AND coalesce(TRY_CAST(trim(DATA_SIGN) AS DOUBLE) = 1, false) = false
), pay AS (
  SELECT CAST(RESERVED_NO AS VARCHAR) AS k, CAST(PAY_TYPE_ID AS VARCHAR) AS t, CAST(CASH_NUM_ID AS VARCHAR) AS CASH_NUM_ID,
         coalesce(PAY_AMOUNT, 'null') AS PAY_AMOUNT FROM cash_dtl
  WHERE DATA_SIGN IS NOT NULL AND coalesce(TRY_CAST(trim(DATA_SIGN) AS DOUBLE) = 1, false) = false
), ptype AS (
  SELECT CAST(PAY_TYPE_ID AS VARCHAR) AS t, coalesce(PAY_TYPE_NAME, 'null') AS PAY_TYPE_NAME FROM pay_type
  WHERE DATA_SIGN IS NOT NULL AND coalesce(TRY_CAST(trim(DATA_SIGN) AS DOUBLE) = 1, false) = false
)
SELECT h1.k AS TML_NUM_ID, st.SUB_UNIT_NAME, l.ITEM_NUM_ID, l.ITEM_NAME, pr.PTY_NUM_3, p.CASH_NUM_ID, p.PAY_AMOUNT, pt.PAY_TYPE_NAME
FROM hdr h1
JOIN store st ON h1.s = st.s AND h1.s <> 'null'
JOIN line l ON l.k = h1.k AND l.k <> 'null'
JOIN product pr ON pr.ITEM_NUM_ID = l.ITEM_NUM_ID AND pr.ITEM_NUM_ID <> 'null'
JOIN hdr h2 ON h2.k = h1.k
JOIN pay p ON p.k = h1.k
JOIN ptype pt ON pt.t = p.t AND pt.t <> 'null'

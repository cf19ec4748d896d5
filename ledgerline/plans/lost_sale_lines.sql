-- Sale lines without a sale document, with the first reason that holds.
SELECT * FROM (
  SELECT l.TML_LINE_ID, l.TML_NUM_ID, l.ITEM_NUM_ID, l.F_AMOUNT, CASE
    WHEN l.DATA_SIGN IS DISTINCT FROM '0' THEN 'line_flag'
    WHEN l.ITEM_NUM_ID IS NULL OR l.ITEM_NUM_ID NOT IN (SELECT ITEM_NUM_ID FROM product_basic) THEN 'no_product'
    WHEN l.ITEM_NUM_ID NOT IN (SELECT ITEM_NUM_ID FROM product_basic WHERE DATA_SIGN = '0') THEN 'product_flag'
    WHEN l.TML_NUM_ID NOT IN (SELECT TML_NUM_ID FROM tml_hdr) THEN 'no_header'
    WHEN l.TML_NUM_ID NOT IN (SELECT TML_NUM_ID FROM tml_hdr WHERE DATA_SIGN = '0') THEN 'header_flag'
    WHEN l.TML_NUM_ID NOT IN (SELECT TML_NUM_ID FROM tml_hdr h JOIN sub_unit s USING (SUB_UNIT_NUM_ID) WHERE h.DATA_SIGN = '0') THEN 'no_store'
    WHEN l.TML_NUM_ID NOT IN (
      SELECT TML_NUM_ID FROM tml_hdr h JOIN sub_unit s USING (SUB_UNIT_NUM_ID)
      WHERE h.DATA_SIGN = '0' AND regexp_full_match(s.DATA_SIGN, '[+-]?[0-9]+') AND TRY_CAST(s.DATA_SIGN AS DECIMAL(38,0)) = 0
    ) THEN 'store_flag'
  END AS reason
  FROM tml_dtl l
) WHERE reason IS NOT NULL

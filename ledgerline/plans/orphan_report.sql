-- Broken references between the POS tables, one row per kind of break.
SELECT 'line_without_header' AS "check", count(*) AS "rows" FROM tml_dtl l
  WHERE NOT EXISTS (SELECT 1 FROM tml_hdr h WHERE h.TML_NUM_ID = l.TML_NUM_ID)
UNION ALL SELECT 'line_unknown_item', count(*) FROM tml_dtl l
  WHERE l.ITEM_NUM_ID IS NULL OR NOT EXISTS (SELECT 1 FROM product_basic p WHERE p.ITEM_NUM_ID = l.ITEM_NUM_ID)
UNION ALL SELECT 'payment_without_order', count(*) FROM cash_dtl c
  WHERE c.RESERVED_NO IS NULL OR NOT EXISTS (SELECT 1 FROM tml_hdr h WHERE h.TML_NUM_ID = c.RESERVED_NO)
UNION ALL SELECT 'payment_unknown_type', count(*) FROM cash_dtl c
  WHERE c.PAY_TYPE_ID IS NULL OR NOT EXISTS (SELECT 1 FROM pay_type t WHERE t.PAY_TYPE_ID = c.PAY_TYPE_ID)
UNION ALL SELECT 'header_unknown_store', count(*) FROM tml_hdr h
  WHERE h.SUB_UNIT_NUM_ID IS NULL OR NOT EXISTS (SELECT 1 FROM sub_unit s WHERE s.SUB_UNIT_NUM_ID = h.SUB_UNIT_NUM_ID)

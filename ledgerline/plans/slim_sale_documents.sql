-- Sale documents without the three top-level raw text measures.
SELECT * EXCLUDE (DEDUCT_AMOUNT_raw, F_AMOUNT_raw, QTY_raw) FROM ({{sale_documents}})

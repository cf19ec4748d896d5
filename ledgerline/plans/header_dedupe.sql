-- One header per order id: the earliest CREATE_DTME; ties by the other columns, ascending with NULLs last.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY TML_NUM_ID ORDER BY CREATE_DTME, SUB_UNIT_NUM_ID, DATA_SIGN, VIP_TYPE,
    TYPE_NUM_ID, TRAN_TYPE_NUM_ID, PRV_NUM_ID, TENANT_NUM_ID, SO_FROM_TYPE, USR_NUM_ID, VIP_NO, CHANNEL_NUM_ID,
    ORDER_DATE) AS rn
  FROM tml_hdr
) WHERE rn = 1

-- Header export: no test rows, whitelisted columns, NULL text as 'null', everything text.
SELECT coalesce(DATA_SIGN, 'null') AS DATA_SIGN, coalesce(VIP_TYPE, 'null') AS VIP_TYPE,
       coalesce(TYPE_NUM_ID, 'null') AS TYPE_NUM_ID, coalesce(TRAN_TYPE_NUM_ID, 'null') AS TRAN_TYPE_NUM_ID,
       coalesce(PRV_NUM_ID, 'null') AS PRV_NUM_ID, CAST(TML_NUM_ID AS VARCHAR) AS TML_NUM_ID,
       coalesce(TENANT_NUM_ID, 'null') AS TENANT_NUM_ID, coalesce(SO_FROM_TYPE, 'null') AS SO_FROM_TYPE,
       CAST(SUB_UNIT_NUM_ID AS VARCHAR) AS SUB_UNIT_NUM_ID, CAST(USR_NUM_ID AS VARCHAR) AS USR_NUM_ID,
       coalesce(VIP_NO, 'null') AS VIP_NO, coalesce(CHANNEL_NUM_ID, 'null') AS CHANNEL_NUM_ID,
       coalesce(ORDER_DATE, 'null') AS ORDER_DATE
FROM tml_hdr
WHERE DATA_SIGN IS NOT NULL AND coalesce(TRY_CAST(trim(DATA_SIGN) AS DOUBLE) = 1, false) = false

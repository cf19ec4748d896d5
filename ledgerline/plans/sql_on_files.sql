-- Sale lines per sales type.
SELECT SALES_TYPE_NUM_ID, count(*) AS lines FROM tml_dtl GROUP BY SALES_TYPE_NUM_ID

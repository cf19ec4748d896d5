-- Every payment of an order as one list per order id, by CASH_NUM_ID.
SELECT RESERVED_NO, count(*) AS n,
       list({'CASH_NUM_ID': CASH_NUM_ID, 'PAY_TYPE_ID': PAY_TYPE_ID, 'PAY_AMOUNT': PAY_AMOUNT,
             'CASH_TYPE_NUM_ID': CASH_TYPE_NUM_ID, 'DATA_SIGN': DATA_SIGN}
            ORDER BY CASH_NUM_ID, PAY_TYPE_ID, PAY_AMOUNT, CASH_TYPE_NUM_ID, DATA_SIGN) AS payments
FROM cash_dtl WHERE RESERVED_NO IS NOT NULL GROUP BY RESERVED_NO

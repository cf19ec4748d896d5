-- Per payment type: distinct payments carried by documents, their orders and amount.
WITH docs AS ({{sale_documents}}),
entries AS (SELECT unnest(cashList, recursive := true) FROM docs),
pays AS (SELECT DISTINCT ON (CASH_NUM_ID) * FROM entries ORDER BY CASH_NUM_ID)
SELECT PAY_TYPE_ID, max(PAY_TYPE_NAME) AS PAY_TYPE_NAME, count(*) AS payments,
       count(DISTINCT RESERVED_NO) AS orders, sum(pay_amount) AS amount
FROM pays GROUP BY PAY_TYPE_ID

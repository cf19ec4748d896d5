-- Per store and day: store name, orders, lines, amount, discount, return lines.
WITH docs AS ({{sale_documents}})
SELECT SUB_UNIT_NUM_ID, CAST(order_pdate AS DATE) AS day, max(SUB_UNIT_NAME) AS SUB_UNIT_NAME,
       count(DISTINCT TML_NUM_ID) AS orders, count(*) AS lines, sum(f_amount) AS amount,
       sum(deduct_amount) AS deduct, count(*) FILTER (WHERE SALES_TYPE_NUM_ID = '2') AS returns
FROM docs WHERE order_pdate IS NOT NULL GROUP BY ALL

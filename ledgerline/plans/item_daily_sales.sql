-- Per product and day: lines, quantity, amount, return lines.
WITH docs AS ({{sale_documents}})
SELECT ITEM_NUM_ID, CAST(order_pdate AS DATE) AS day, count(*) AS lines, sum(qty) AS qty,
       sum(f_amount) AS amount, count(*) FILTER (WHERE SALES_TYPE_NUM_ID = '2') AS return_lines
FROM docs WHERE order_pdate IS NOT NULL GROUP BY ALL

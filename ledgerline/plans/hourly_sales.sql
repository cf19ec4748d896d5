-- Per day of week and hour: lines, distinct orders, quantity, amount.
WITH docs AS ({{sale_documents}})
SELECT f_week, f_hour, count(*) AS lines, count(DISTINCT TML_NUM_ID) AS orders, sum(qty) AS qty, sum(f_amount) AS amount
FROM docs WHERE f_week IS NOT NULL AND f_hour IS NOT NULL GROUP BY ALL

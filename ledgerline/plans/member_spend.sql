-- Per loyalty card: orders, lines, amount, first and last order time, stores.
WITH docs AS ({{sale_documents}})
SELECT VIP_NO, count(DISTINCT TML_NUM_ID) AS orders, count(*) AS lines, sum(f_amount) AS amount,
       min(order_pdate) AS first_order, max(order_pdate) AS last_order,
       count(DISTINCT SUB_UNIT_NUM_ID) AS stores
FROM docs WHERE VIP_NO IS NOT NULL GROUP BY VIP_NO

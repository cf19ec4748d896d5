-- Work orders with MODEL for small plans (key 1) and LINE_CODE for the rest (key 2).
SELECT WO_CODE, PLAN_QTY,
       CASE WHEN PLAN_QTY < 1000 THEN MODEL END AS MODEL,
       CASE WHEN PLAN_QTY < 1000 THEN NULL ELSE LINE_CODE END AS LINE_CODE,
       CASE WHEN PLAN_QTY < 1000 THEN 1 ELSE 2 END AS key
FROM work_order

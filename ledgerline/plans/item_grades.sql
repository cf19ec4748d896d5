-- Live products graded by the share of turnover that lies in products with more of it.
WITH docs AS ({{sale_documents}}),
sold AS (SELECT ITEM_NUM_ID, round(sum(f_amount), 2) AS amount FROM docs GROUP BY ITEM_NUM_ID),
p AS (SELECT b.ITEM_NUM_ID, b.ITEM_GRADE, CAST(greatest(coalesce(s.amount, 0), 0) AS DECIMAL(30, 2)) AS amount
      FROM product_basic b LEFT JOIN sold s USING (ITEM_NUM_ID) WHERE b.DATA_SIGN = '0'),
t AS (SELECT *, CAST(coalesce(sum(amount) OVER (ORDER BY amount DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS DOUBLE)
                / nullif(CAST(sum(amount) OVER () AS DOUBLE), 0) AS share_above FROM p),
g AS (SELECT *, CASE WHEN amount = 0 THEN 'C' WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS grade FROM t)
SELECT ITEM_NUM_ID, ITEM_GRADE, CAST(amount AS DOUBLE) AS amount, share_above, grade, grade IS DISTINCT FROM ITEM_GRADE AS differs FROM g

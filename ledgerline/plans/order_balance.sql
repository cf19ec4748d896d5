-- Per order with documents: line amount, discount, payments counted once, gap and balance flag.
WITH docs AS ({{sale_documents}}),
o AS (SELECT TML_NUM_ID, count(*) AS lines, sum(f_amount) AS line_amount, sum(deduct_amount) AS deduct,
             any_value(cashList) AS cash FROM docs GROUP BY TML_NUM_ID),
p AS (SELECT TML_NUM_ID, lines, line_amount, deduct,
             list_sum(list_filter(list_transform(cash, lambda c: c.pay_amount), lambda v: v IS NOT NULL)) AS paid FROM o)
SELECT TML_NUM_ID, lines, line_amount, deduct, paid, paid - line_amount AS gap,
       coalesce(abs(paid - line_amount) < 0.005, false) AS balanced
FROM p

-- Per store and sales day: turnover of orders that had arrived by its end, within a week after, and at all.
WITH docs AS ({{sale_documents}}),
arrived AS (
  SELECT h.TML_NUM_ID, min(h.CREATE_DTME) AS arrival FROM tml_hdr h JOIN sub_unit s USING (SUB_UNIT_NUM_ID)
  WHERE h.DATA_SIGN = '0' AND regexp_full_match(s.DATA_SIGN, '[+-]?[0-9]+') AND TRY_CAST(s.DATA_SIGN AS DECIMAL(38,0)) = 0
  GROUP BY h.TML_NUM_ID
),
sold AS (
  SELECT d.SUB_UNIT_NUM_ID, d.TML_NUM_ID, d.f_amount, CAST(d.order_pdate AS DATE) AS day, a.arrival
  FROM docs d JOIN arrived a USING (TML_NUM_ID) WHERE d.order_pdate IS NOT NULL
)
SELECT SUB_UNIT_NUM_ID, day,
       sum(f_amount) FILTER (WHERE arrival < day + INTERVAL 1 DAY) AS first_amount,
       sum(f_amount) FILTER (WHERE arrival < day + INTERVAL 8 DAY) AS week_amount,
       sum(f_amount) AS final_amount,
       count(DISTINCT TML_NUM_ID) FILTER (WHERE arrival >= day + INTERVAL 1 DAY) AS late_orders,
       max(arrival) AS complete_at
FROM sold GROUP BY SUB_UNIT_NUM_ID, day

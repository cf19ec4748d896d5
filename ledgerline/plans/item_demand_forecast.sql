-- Mean quantity of the same weekday in the last four weeks, per store, product and day of the coming week.
WITH sold AS (
  SELECT SUB_UNIT_NUM_ID, ITEM_NUM_ID, CAST(order_pdate AS DATE) AS sold_on, qty
  FROM ({{sale_documents}}) WHERE order_pdate IS NOT NULL AND qty > 0
), history AS (
  SELECT *, (SELECT max(sold_on) FROM sold) AS last_day FROM sold WHERE sold_on > (SELECT max(sold_on) FROM sold) - 28
), days AS (
  SELECT DISTINCT SUB_UNIT_NUM_ID, ITEM_NUM_ID, last_day + CAST(ahead AS INT) AS day FROM history, range(1, 8) r(ahead)
)
SELECT d.SUB_UNIT_NUM_ID, d.ITEM_NUM_ID, d.day, coalesce(sum(h.qty), 0) / 4 AS forecast
FROM days d LEFT JOIN history h
  ON h.SUB_UNIT_NUM_ID = d.SUB_UNIT_NUM_ID AND h.ITEM_NUM_ID = d.ITEM_NUM_ID AND dayofweek(h.sold_on) = dayofweek(d.day)
GROUP BY ALL

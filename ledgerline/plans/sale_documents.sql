-- One document per live sale line with its earliest live header (live store), product, payments and time fields.
-- Headers tied on creation time are ordered by their other columns, ascending with NULLs last.
WITH stores AS (
  SELECT SUB_UNIT_NUM_ID, SUB_UNIT_NAME, SUB_UNIT_TYPE FROM sub_unit
  WHERE regexp_full_match(DATA_SIGN, '[+-]?[0-9]+') AND TRY_CAST(DATA_SIGN AS DECIMAL(38,0)) = 0
), hdr_ranked AS (
  SELECT h.*, s.SUB_UNIT_NAME, s.SUB_UNIT_TYPE,
         row_number() OVER (PARTITION BY h.TML_NUM_ID ORDER BY h.CREATE_DTME, h.SUB_UNIT_NUM_ID, h.VIP_TYPE,
           h.TYPE_NUM_ID, h.TRAN_TYPE_NUM_ID, h.PRV_NUM_ID, h.SO_FROM_TYPE, h.USR_NUM_ID, h.VIP_NO,
           h.CHANNEL_NUM_ID, h.ORDER_DATE) AS rn
  FROM tml_hdr h JOIN stores s ON h.SUB_UNIT_NUM_ID = s.SUB_UNIT_NUM_ID
  WHERE h.DATA_SIGN = '0'
), hdr_parts AS (
  SELECT *, regexp_extract(ORDER_DATE, '[0-9]{2}-[0-9]{1,2}月 ?-[0-9]{2} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]+ (上午|下午)', 0) AS txt
  FROM hdr_ranked WHERE rn = 1
), hdr_nums AS (
  SELECT *, txt <> '' AS matched, ends_with(txt, '下午') AS pm,
         TRY_CAST(regexp_split_to_array(txt, '[^0-9]+')[1] AS INT) AS d,
         TRY_CAST(regexp_split_to_array(txt, '[^0-9]+')[2] AS INT) AS m,
         2000 + TRY_CAST(regexp_split_to_array(txt, '[^0-9]+')[3] AS INT) AS y,
         TRY_CAST(regexp_split_to_array(txt, '[^0-9]+')[4] AS INT) AS hh,
         TRY_CAST(regexp_split_to_array(txt, '[^0-9]+')[5] AS INT) AS mi,
         TRY_CAST(regexp_split_to_array(txt, '[^0-9]+')[6] AS INT) AS ss
  FROM hdr_parts
), hdr AS (
  SELECT *,
         CASE WHEN matched AND m BETWEEN 1 AND 12 AND hh BETWEEN 0 AND 12 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
              THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', y, m, d, hh % 12 + CASE WHEN pm THEN 12 ELSE 0 END, mi, ss), '%Y-%m-%d %H:%M:%S')
         END AS t
  FROM hdr_nums
), pays AS (
  SELECT c.RESERVED_NO,
         list({'CASH_NUM_ID': c.CASH_NUM_ID, 'RESERVED_NO': c.RESERVED_NO, 'PAY_TYPE_ID': c.PAY_TYPE_ID,
               'PAY_AMOUNT_raw': c.PAY_AMOUNT,
               'pay_amount': CASE WHEN regexp_full_match(c.PAY_AMOUNT, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN TRY_CAST(trim(c.PAY_AMOUNT) AS DOUBLE) END,
               'CASH_TYPE_NUM_ID': c.CASH_TYPE_NUM_ID, 'DATA_SIGN': c.DATA_SIGN,
               'PAY_TYPE_NAME': p.PAY_TYPE_NAME, 'IS_REAL': p.IS_REAL}
              ORDER BY c.CASH_NUM_ID) AS cashList
  FROM cash_dtl c JOIN pay_type p ON c.PAY_TYPE_ID = p.PAY_TYPE_ID
  WHERE c.DATA_SIGN = '0' AND p.DATA_SIGN = '0' AND c.RESERVED_NO IS NOT NULL
  GROUP BY c.RESERVED_NO
)
SELECT l.TML_LINE_ID, l.TML_NUM_ID, l.ITEM_NUM_ID, h.SUB_UNIT_NUM_ID, l.DATA_SIGN, h.VIP_TYPE, h.TYPE_NUM_ID,
       h.TRAN_TYPE_NUM_ID, h.PRV_NUM_ID, l.TENANT_NUM_ID, h.SO_FROM_TYPE, h.USR_NUM_ID, h.VIP_NO, h.CHANNEL_NUM_ID,
       h.ORDER_DATE, h.SUB_UNIT_NAME, h.SUB_UNIT_TYPE, l.ITEM_NAME, l.SALES_TYPE_NUM_ID, l.SIM_ITEM_NAME,
       l.DEDUCT_AMOUNT AS DEDUCT_AMOUNT_raw, l.F_AMOUNT AS F_AMOUNT_raw, l.QTY AS QTY_raw,
       CASE WHEN regexp_full_match(l.DEDUCT_AMOUNT, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN TRY_CAST(trim(l.DEDUCT_AMOUNT) AS DOUBLE) END AS deduct_amount,
       CASE WHEN regexp_full_match(l.F_AMOUNT, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN TRY_CAST(trim(l.F_AMOUNT) AS DOUBLE) END AS f_amount,
       CASE WHEN regexp_full_match(l.QTY, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN TRY_CAST(trim(l.QTY) AS DOUBLE) END AS qty,
       p.ITEMID, p.ITEM_GRADE, p.PTY_NUM_1, p.PTY_NUM_2, p.PTY_NUM_3, p.PURCHASE_TYPE_NUM_ID, p.BRAND_ID,
       strftime(h.t, '%Y-%m-%d %H:%M:%S') AS order_fdate, h.t AS order_pdate,
       CASE WHEN h.matched AND h.t IS NULL THEN 'unparseable order time: ' || h.ORDER_DATE END AS _exception,
       CAST(year(h.t) AS INT) AS f_year, CAST(month(h.t) AS INT) AS f_month, CAST(day(h.t) AS INT) AS f_day,
       CAST(dayofweek(h.t) + 1 AS INT) AS f_week, CAST(hour(h.t) AS INT) AS f_hour,
       coalesce(c.cashList, []) AS cashList
FROM tml_dtl l
JOIN product_basic p ON l.ITEM_NUM_ID = p.ITEM_NUM_ID AND p.DATA_SIGN = '0'
JOIN hdr h ON l.TML_NUM_ID = h.TML_NUM_ID
LEFT JOIN pays c ON c.RESERVED_NO = l.TML_NUM_ID
WHERE l.DATA_SIGN = '0'

-- Every header's Oracle-form order time parsed into a timestamp, its text and calendar fields.
WITH found AS (
  SELECT TML_NUM_ID, ORDER_DATE,
         regexp_extract(ORDER_DATE, '[0-9]{2}-[0-9]{1,2}月 ?-[0-9]{2} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]+ (上午|下午)', 0) AS txt
  FROM tml_hdr
), parts AS (
  SELECT TML_NUM_ID, ORDER_DATE, txt, txt <> '' AS matched,
         regexp_split_to_array(txt, '[^0-9]+') AS p,
         ends_with(txt, '下午') AS pm
  FROM found
), nums AS (
  SELECT TML_NUM_ID, ORDER_DATE, matched, pm,
         TRY_CAST(p[1] AS INT) AS d, TRY_CAST(p[2] AS INT) AS m, 2000 + TRY_CAST(p[3] AS INT) AS y,
         TRY_CAST(p[4] AS INT) AS hh, TRY_CAST(p[5] AS INT) AS mi, TRY_CAST(p[6] AS INT) AS ss
  FROM parts
), ts AS (
  SELECT TML_NUM_ID, ORDER_DATE, matched,
         CASE WHEN matched AND m BETWEEN 1 AND 12 AND hh BETWEEN 0 AND 12 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
              THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', y, m, d, hh % 12 + CASE WHEN pm THEN 12 ELSE 0 END, mi, ss), '%Y-%m-%d %H:%M:%S')
         END AS t
  FROM nums
)
SELECT TML_NUM_ID, ORDER_DATE,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS order_fdate,
       t AS order_pdate,
       CAST(year(t) AS INT) AS f_year, CAST(month(t) AS INT) AS f_month, CAST(day(t) AS INT) AS f_day,
       CAST(dayofweek(t) + 1 AS INT) AS f_week, CAST(hour(t) AS INT) AS f_hour,
       CASE WHEN matched THEN t IS NULL END AS bad_date
FROM ts

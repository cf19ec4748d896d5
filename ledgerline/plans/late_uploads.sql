-- Per machine and inspection day: distinct records, late ones (over an hour), largest delay in whole seconds.
WITH once AS (SELECT DISTINCT INSP_ID, MACHINE, CAST(INSPECT_TIME AS DATE) AS day,
                     epoch_us(UPLOAD_TIME) - epoch_us(INSPECT_TIME) AS d FROM inspection)
SELECT MACHINE, day, count(*) AS records, count(*) FILTER (WHERE d > 3600000000) AS late,
       CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_s
FROM once GROUP BY ALL

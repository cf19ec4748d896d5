-- Boards whose panel holds another board that failed its latest functional test.
WITH last AS (SELECT sn, arg_max(RESULT, (TEST_TIME, TEST_ID)) AS last_result FROM func_test GROUP BY sn),
boards AS (SELECT DISTINCT panelid, sn FROM process_rec WHERE panelid IS NOT NULL)
SELECT a.panelid, a.sn, count(*) AS failed_others, any_value(l.last_result) AS last_result
FROM boards a
JOIN boards b ON a.panelid = b.panelid AND a.sn <> b.sn
JOIN last f ON f.sn = b.sn AND f.last_result = 'FAIL'
LEFT JOIN last l ON l.sn = a.sn
GROUP BY a.panelid, a.sn

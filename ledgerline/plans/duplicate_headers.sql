-- Order ids with several header rows: rows and distinct versions.
SELECT TML_NUM_ID, count(*) AS copies, count(DISTINCT h) AS versions
FROM (SELECT TML_NUM_ID, tml_hdr AS h FROM tml_hdr) GROUP BY TML_NUM_ID HAVING count(*) >= 2

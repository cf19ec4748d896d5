-- Per work order, AOI defect codes by frequency (each record once) with share and rank.
WITH once AS (SELECT DISTINCT ON (INSP_ID) INSP_ID, workOrder, DEFECT_CODES FROM inspection
              WHERE STATION = 'AOI' AND workOrder IS NOT NULL ORDER BY INSP_ID),
codes AS (SELECT workOrder, unnest(DEFECT_CODES) AS code FROM once),
c AS (SELECT workOrder, code, count(*) AS occurrences FROM codes GROUP BY ALL)
SELECT workOrder, code, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY workOrder) AS share,
       CAST(row_number() OVER (PARTITION BY workOrder ORDER BY occurrences DESC, code ASC NULLS LAST) AS INT) AS rank
FROM c

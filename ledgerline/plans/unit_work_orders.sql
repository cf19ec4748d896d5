-- Per inspected board: work order of its first AOI record (else first SPI record) and matching work-order rows.
WITH u AS (
  SELECT sn,
    count(*) FILTER (WHERE STATION = 'AOI') AS n_aoi,
    first(workOrder ORDER BY INSPECT_TIME, INSP_ID) FILTER (WHERE STATION = 'AOI') AS wo_aoi,
    first(workOrder ORDER BY INSPECT_TIME, INSP_ID) FILTER (WHERE STATION = 'SPI') AS wo_spi
  FROM inspection WHERE sn IS NOT NULL GROUP BY sn
), w AS (
  SELECT sn, CASE WHEN n_aoi > 0 THEN wo_aoi ELSE wo_spi END AS wo FROM u
), c AS (SELECT WO_CODE, count(*) AS n FROM work_order GROUP BY WO_CODE)
SELECT w.sn, w.wo, CASE WHEN w.wo IS NOT NULL THEN coalesce(c.n, 0) END AS wo_rows
FROM w LEFT JOIN c ON c.WO_CODE = w.wo

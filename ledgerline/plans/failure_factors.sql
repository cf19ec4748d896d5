-- Machines, testers, defects, work orders, models and lines of tested boards, with their share of failed boards.
WITH u AS ({{remapped_units}}), w AS ({{unit_work_orders}}),
k AS (SELECT m_sn, min(sn) AS sn FROM u GROUP BY m_sn),
t AS (SELECT sn AS m_sn, bool_or(RESULT = 'FAIL') AS failed FROM func_test GROUP BY sn),
b AS (SELECT k.sn, k.m_sn, t.failed, w.wo FROM k JOIN t USING (m_sn) JOIN w USING (sn)),
pairs AS (
  SELECT 'machine' AS factor, i.MACHINE AS value, b.sn, b.failed FROM b JOIN inspection i USING (sn) WHERE i.STATION IN ('AOI', 'SPI')
  UNION SELECT 'tester', f.TESTER, b.sn, b.failed FROM b JOIN func_test f ON f.sn = b.m_sn
  UNION SELECT 'defect', unnest(i.DEFECT_CODES), b.sn, b.failed FROM b JOIN inspection i USING (sn) WHERE i.STATION = 'AOI'
  UNION SELECT 'work_order', wo, sn, failed FROM b
  UNION SELECT 'model', o.MODEL, b.sn, b.failed FROM b JOIN work_order o ON o.WO_CODE = b.wo
  UNION SELECT 'line', o.LINE_CODE, b.sn, b.failed FROM b JOIN work_order o ON o.WO_CODE = b.wo
)
SELECT factor, value, count(*) AS boards, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE failed) / count(*) AS fail_rate,
       count(*) FILTER (WHERE failed) / count(*) / (SELECT nullif(avg(CAST(failed AS INT)), 0) FROM b) AS lift
FROM pairs WHERE value IS NOT NULL GROUP BY factor, value

-- Planned quantity of every work-order row against its boards inspected, tested and passed.
WITH last AS (SELECT sn, arg_max(RESULT, (TEST_TIME, TEST_ID)) AS last_result FROM func_test GROUP BY sn),
boards AS (SELECT w.wo, r.m_sn FROM ({{unit_work_orders}}) w JOIN ({{remapped_units}}) r USING (sn)),
counts AS (
  SELECT wo, count(*) AS inspected, count(DISTINCT CASE WHEN l.sn IS NOT NULL THEN m_sn END) AS tested,
         count(DISTINCT CASE WHEN l.last_result = 'PASS' THEN m_sn END) AS passed
  FROM boards LEFT JOIN last l ON l.sn = m_sn GROUP BY wo
)
SELECT o.WO_CODE, o.STATUS, o.PLAN_QTY, coalesce(inspected, 0) AS inspected, coalesce(tested, 0) AS tested,
       coalesce(passed, 0) AS passed, coalesce(passed, 0) / nullif(o.PLAN_QTY, 0)::DOUBLE AS progress
FROM work_order o LEFT JOIN counts c ON c.wo = o.WO_CODE

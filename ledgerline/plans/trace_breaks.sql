-- Inspected boards without a final serial of their own, with the first reason that holds.
WITH u AS ({{unit_panel}}), r AS ({{remapped_units}}),
b AS (SELECT r.sn, u.m_pid, r.m_sn, r.paired, min(r.sn) OVER (PARTITION BY r.m_sn) AS first_sn FROM r JOIN u USING (sn))
SELECT * FROM (
  SELECT sn, m_pid, m_sn, CASE
    WHEN sn > first_sn THEN 'serial_taken'
    WHEN m_pid IS NULL THEN 'no_panel'
    WHEN NOT EXISTS (SELECT 1 FROM process_rec p WHERE p.panelid = b.m_pid) THEN 'panel_not_marked'
    WHEN NOT paired THEN 'no_serial_left'
  END AS reason FROM b
) WHERE reason IS NOT NULL

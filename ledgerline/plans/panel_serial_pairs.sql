-- Per panel, sorted tracking codes paired with sorted laser-marked serials by position.
WITH u AS ({{unit_panel}}),
a AS (SELECT m_pid AS panel, sn, row_number() OVER (PARTITION BY m_pid ORDER BY sn) AS pos FROM u WHERE m_pid IS NOT NULL),
b AS (SELECT panelid AS panel, sn, row_number() OVER (PARTITION BY panelid ORDER BY sn) AS pos FROM process_rec WHERE panelid IS NOT NULL)
SELECT a.panel, CAST(a.pos AS INT) AS pos, a.sn AS old_sn, b.sn AS new_sn FROM a JOIN b ON a.panel = b.panel AND a.pos = b.pos

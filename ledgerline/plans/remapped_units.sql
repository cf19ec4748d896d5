-- Every inspected board with its paired final serial, else its own tracking code.
WITH u AS ({{unit_panel}}), p AS ({{panel_serial_pairs}})
SELECT u.sn, coalesce(p.new_sn, u.sn) AS m_sn, p.new_sn IS NOT NULL AS paired FROM u LEFT JOIN p ON p.old_sn = u.sn

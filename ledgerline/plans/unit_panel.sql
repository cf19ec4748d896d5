-- Per inspected board: AOI and SPI record counts; panel = last non-NULL AOI panel, else first non-NULL SPI panel.
SELECT sn,
  count(*) FILTER (WHERE STATION = 'AOI') AS aoi_records,
  count(*) FILTER (WHERE STATION = 'SPI') AS spi_records,
  coalesce(
    last(panelId ORDER BY INSPECT_TIME, INSP_ID) FILTER (WHERE STATION = 'AOI' AND panelId IS NOT NULL),
    first(panelId ORDER BY INSPECT_TIME, INSP_ID) FILTER (WHERE STATION = 'SPI' AND panelId IS NOT NULL)
  ) AS m_pid
FROM inspection WHERE sn IS NOT NULL GROUP BY sn

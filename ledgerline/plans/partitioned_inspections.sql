-- Every inspection row with its inspection day.
SELECT *, CAST(INSPECT_TIME AS DATE) AS insp_day FROM inspection

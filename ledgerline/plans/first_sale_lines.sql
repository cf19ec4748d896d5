-- The first thousand sale lines by line id.
SELECT * FROM tml_dtl ORDER BY TML_LINE_ID LIMIT 1000

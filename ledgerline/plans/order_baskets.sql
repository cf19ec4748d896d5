-- One basket per order: distinct non-NULL categories of its documents, sorted.
SELECT TML_NUM_ID, list_sort(list_distinct(list(PTY_NUM_3))) AS items
FROM ({{sale_documents}}) WHERE PTY_NUM_3 IS NOT NULL GROUP BY TML_NUM_ID

-- Baskets per number of distinct categories, with their share of all baskets.
WITH b AS ({{order_baskets}})
SELECT CAST(len(items) AS INT) AS size, count(*) AS baskets, count(*) / (SELECT count(*) FROM b) AS share
FROM b GROUP BY len(items)

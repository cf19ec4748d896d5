-- Every category set contained in at least ceil(0.001 * N) baskets, by enumerating each basket's subsets.
WITH b AS ({{order_baskets}}),
masks AS (SELECT items, unnest(range(1, (1::BIGINT << len(items)))) AS m FROM b),
subsets AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items FROM masks)
SELECT items, count(*) AS freq FROM subsets GROUP BY items
HAVING count(*) >= (SELECT ceil(0.001 * count(*)) FROM b)

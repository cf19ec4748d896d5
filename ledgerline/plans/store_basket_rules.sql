-- Rules mined per store: itemsets in at least max(2, ceil(0.02 * N_s)) of the store's baskets.
WITH docs AS ({{sale_documents}}),
b AS (SELECT TML_NUM_ID, max(SUB_UNIT_NUM_ID) AS s, list_sort(list_distinct(list(PTY_NUM_3))) AS items
      FROM docs WHERE PTY_NUM_3 IS NOT NULL GROUP BY TML_NUM_ID),
n AS (SELECT s, count(*) AS n, greatest(2, ceil(0.02 * count(*))) AS min_count FROM b GROUP BY s),
masks AS (SELECT s, items, unnest(range(1, (1::BIGINT << len(items)))) AS m FROM b),
subsets AS (SELECT s, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items FROM masks),
fi AS (SELECT subsets.s, items, count(*) AS freq FROM subsets JOIN n ON subsets.s = n.s
       GROUP BY subsets.s, items, n.min_count HAVING count(*) >= n.min_count),
cand AS (SELECT s, items, freq, unnest(items) AS consequent FROM fi WHERE len(items) >= 2),
r AS (SELECT s, list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, freq AS freq_xy FROM cand)
SELECT r.s AS SUB_UNIT_NUM_ID, r.antecedent, r.consequent, r.freq_xy / a.freq AS confidence, r.freq_xy / n.n AS support
FROM r JOIN fi a ON a.s = r.s AND a.items = r.antecedent JOIN n ON n.s = r.s
WHERE r.freq_xy / a.freq >= 0.04

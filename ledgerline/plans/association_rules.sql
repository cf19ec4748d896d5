-- Single-consequent rules among frequent category sets with confidence at least 0.04.
WITH fi AS ({{frequent_itemsets}}),
n AS (SELECT count(*) AS n FROM ({{order_baskets}})),
cand AS (SELECT items, freq, unnest(items) AS consequent FROM fi WHERE len(items) >= 2),
r AS (SELECT list_filter(c.items, lambda x: x <> c.consequent) AS antecedent, c.consequent, c.freq AS freq_xy FROM cand c)
SELECT r.antecedent, r.consequent, r.freq_xy / a.freq AS confidence,
       (r.freq_xy / a.freq) / (s.freq / n.n) AS lift, r.freq_xy / n.n AS support
FROM r JOIN fi a ON a.items = r.antecedent JOIN fi s ON s.items = [r.consequent] CROSS JOIN n
WHERE r.freq_xy / a.freq >= 0.04

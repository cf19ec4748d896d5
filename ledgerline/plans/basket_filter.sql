-- Baskets with a category matching ^99 or 12$.
SELECT TML_NUM_ID, items FROM ({{order_baskets}})
WHERE len(list_filter(items, lambda x: regexp_matches(x, '^99') OR regexp_matches(x, '12$'))) > 0

-- Consequents of every rule whose antecedent a basket contains, minus the basket's own items.
WITH b AS ({{order_baskets}}), r AS ({{association_rules}}),
hits AS (
  SELECT b.TML_NUM_ID, list_sort(list_distinct(list(r.consequent))) AS prediction
  FROM b JOIN r ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
  GROUP BY b.TML_NUM_ID
)
SELECT b.TML_NUM_ID, b.items, coalesce(h.prediction, []) AS prediction FROM b LEFT JOIN hits h USING (TML_NUM_ID)

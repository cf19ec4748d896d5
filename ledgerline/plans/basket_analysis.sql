-- Rules grouped by antecedent, consequents by falling confidence, then consequent.
SELECT antecedent, list({'consequent': consequent, 'confidence': confidence} ORDER BY confidence DESC, consequent) AS rules
FROM ({{association_rules}}) GROUP BY antecedent

-- The payments with the features that need no other payment.
WITH subjects AS (SELECT * FROM payments)
SELECT * FROM {with_rule_features}

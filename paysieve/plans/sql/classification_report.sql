WITH sides AS (
    SELECT model_used, unnest(['Legit', 'Fraud']) AS report_row, unnest([tn, tp]) AS correct,
        unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
    FROM {classification_metrics}
), classes AS (
    SELECT
        model_used,
        report_row,
        correct / greatest(predicted, 1) AS precision,
        correct / greatest(support, 1) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
        support
    FROM sides
)
SELECT * FROM classes
UNION ALL
SELECT model_used, 'accuracy', NULL, NULL, sum(correct) / sum(support), CAST(sum(support) AS BIGINT)
FROM sides GROUP BY model_used
UNION ALL
SELECT model_used, 'macro avg', avg(COLUMNS('precision|recall|f1_score')), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model_used
UNION ALL
SELECT model_used, 'weighted avg', sum(COLUMNS('precision|recall|f1_score') * support) / sum(support),
    CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model_used

SELECT
    model_used, accuracy, "precision", recall, f1_score, roc_auc,
    row_number() OVER (
        ORDER BY
            f1_score DESC,
            list_position(['Logistic Regression', 'Random Forest', 'SVM'], model_used) NULLS LAST,
            model_used
    ) = 1 AS is_best
FROM {classification_metrics} JOIN {roc_auc} USING (model_used)

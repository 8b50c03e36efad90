-- uses: area_under_roc, area_under_pr, confusion_metrics
SELECT model_name, scored_rows, roc_area, pr_area, accuracy, "precision", recall, f1
FROM area_under_roc JOIN area_under_pr USING (model_name) JOIN confusion_metrics USING (model_name)

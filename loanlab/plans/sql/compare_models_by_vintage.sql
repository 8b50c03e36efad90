-- uses: curve_areas
SELECT model_name, scope, originate_year, scored_rows, roc_area, pr_area, accuracy FROM curve_areas

-- uses: curve_areas
SELECT model_name, scored_rows, positives, pr_area FROM curve_areas WHERE scope = 'all'

-- uses: curve_areas
SELECT model_name, positives, negatives, roc_area FROM curve_areas WHERE scope = 'all'

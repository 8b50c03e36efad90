SELECT
    floor(credit_score / 20)::BIGINT * 20 AS score_band,
    ceil(original_ltv / 10)::BIGINT * 10 AS ltv_band,
    count(*) AS loans,
    count(*) FILTER (serious_delinquency = 'Y') AS defaults,
    defaults / loans AS default_rate
FROM training_loans
WHERE credit_score IS NOT NULL AND original_ltv IS NOT NULL
GROUP BY CUBE (score_band, ltv_band)
HAVING count(*) > 0

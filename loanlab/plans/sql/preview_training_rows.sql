SELECT row_number() OVER ()::INTEGER AS position, *
FROM (SELECT * FROM training_loans ORDER BY ALL NULLS FIRST LIMIT 10)

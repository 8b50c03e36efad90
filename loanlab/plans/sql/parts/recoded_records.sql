-- The loan records of both agencies in the shared vocabulary.
-- uses: recoded_fannie, recoded_freddie
SELECT * FROM recoded_fannie UNION ALL BY NAME SELECT * FROM recoded_freddie

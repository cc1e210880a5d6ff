-- Occupation counts in train and test side by side; NULL where absent.
WITH tr AS (SELECT occupation, count(*) AS n FROM census_train GROUP BY occupation),
te AS (SELECT occupation, count(*) AS n FROM census_test GROUP BY occupation)
SELECT coalesce(tr.occupation, te.occupation) AS occupation,
       CAST(tr.n AS BIGINT) AS in_train, CAST(te.n AS BIGINT) AS in_test
FROM tr FULL OUTER JOIN te ON tr.occupation IS NOT DISTINCT FROM te.occupation

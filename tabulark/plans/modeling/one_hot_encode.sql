-- Train education values with their index and a one-hot array of width k-1.
WITH lv AS (
  SELECT education AS value, row_number() OVER (ORDER BY count(*) DESC, education) - 1 AS idx
  FROM census_train WHERE education IS NOT NULL GROUP BY education),
k AS (SELECT count(*) AS k FROM lv)
SELECT t.education, CAST(lv.idx AS DOUBLE) AS education_cat,
       list_transform(range(CAST((SELECT k FROM k) - 1 AS BIGINT)),
                      lambda i: CASE WHEN i = lv.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS education_vec
FROM census_train t JOIN lv ON t.education = lv.value

-- Train index of each test native_country value; unseen values and NULL get k.
WITH lv AS (
  SELECT native_country AS value,
         row_number() OVER (ORDER BY count(*) DESC, native_country) - 1 AS idx
  FROM census_train WHERE native_country IS NOT NULL GROUP BY native_country),
k AS (SELECT count(*) AS k FROM lv)
SELECT t.native_country, CAST(coalesce(lv.idx, (SELECT k FROM k)) AS DOUBLE) AS native_country_cat
FROM census_test t LEFT JOIN lv ON t.native_country = lv.value

-- Every combination of distinct candidates per model, first parameter (by name) slowest.
WITH p AS (
  SELECT model_name, param_name,
         list_sort(list_distinct(list_filter(flatten(list(candidates)), lambda x: x IS NOT NULL))) AS vals
  FROM param_grid GROUP BY model_name, param_name),
v AS (
  SELECT model_name, param_name, unnest(vals) AS value,
         unnest(range(len(vals))) AS idx, len(vals) AS size
  FROM p),
s AS (
  SELECT model_name, param_name, len(vals) AS size,
         row_number() OVER (PARTITION BY model_name ORDER BY param_name) AS pos
  FROM p),
t AS (
  SELECT a.model_name, a.param_name, a.size,
         CAST(coalesce(product(b.size), 1) AS BIGINT) AS stride
  FROM s a LEFT JOIN s b ON a.model_name = b.model_name AND b.pos > a.pos
  GROUP BY a.model_name, a.param_name, a.size),
tot AS (SELECT model_name, CAST(product(size) AS BIGINT) AS total FROM s GROUP BY model_name),
c AS (
  SELECT model_name, unnest(range(1, total + 1)) AS combination_no FROM tot WHERE total > 0)
SELECT c.model_name, CAST(c.combination_no AS INTEGER) AS combination_no, t.param_name, v.value
FROM c JOIN t ON c.model_name = t.model_name
JOIN v ON v.model_name = t.model_name AND v.param_name = t.param_name
      AND v.idx = ((c.combination_no - 1) // t.stride) % t.size

-- Numeric fields (1, 3, 5, 11, 12, 13) of well-formed lines parsed as numbers.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM census_lines),
f AS (
  SELECT file_name, line_no, text, string_split(text, ',') AS parts FROM l
  WHERE NOT starts_with(text, '|') AND text <> ''),
p AS (SELECT unnest([1, 3, 5, 11, 12, 13]) AS field),
x AS (
  SELECT f.file_name, f.line_no, CAST(p.field AS INTEGER) AS field, f.parts[p.field] AS raw
  FROM f, p WHERE len(f.parts) = 15)
SELECT file_name, line_no, field, raw,
       CASE WHEN regexp_full_match(trim(raw), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(raw) AS DOUBLE) END AS value,
       trim(raw) = '' OR regexp_full_match(trim(raw), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS ok
FROM x

-- Lines that cannot be parsed, per file and reason.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM census_lines),
f AS (
  SELECT file_name, line_no, text, string_split(text, ',') AS parts FROM l
  WHERE NOT starts_with(text, '|') AND text <> ''),
c AS (
  SELECT *, CASE
    WHEN len(parts) <> 15 THEN 'field_count'
    WHEN NOT ((trim(parts[1]) = '' OR (regexp_full_match(trim(parts[1]), '^[+-]?[0-9]+$') AND TRY_CAST(trim(parts[1]) AS INTEGER) IS NOT NULL))
          AND (trim(parts[3]) = '' OR regexp_full_match(trim(parts[3]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[5]) = '' OR regexp_full_match(trim(parts[5]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[11]) = '' OR regexp_full_match(trim(parts[11]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[12]) = '' OR regexp_full_match(trim(parts[12]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[13]) = '' OR regexp_full_match(trim(parts[13]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN 'bad_number'
  END AS reason FROM f)
SELECT file_name, reason, CAST(count(*) AS BIGINT) AS n_lines FROM c WHERE reason IS NOT NULL GROUP BY ALL

-- Position, Spark SQL type name and role of each train column.
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type = 'VARCHAR' THEN 'factor'
            WHEN data_type IN ('INTEGER', 'DOUBLE') THEN 'numeric' ELSE 'none' END AS role
FROM information_schema.columns WHERE table_name = 'census_train'

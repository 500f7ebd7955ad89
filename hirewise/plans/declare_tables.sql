-- The declared columns of the three store tables.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       column_name = 'id' AS is_key
FROM information_schema.columns
WHERE table_name IN ('departments', 'jobs', 'hired_employees')

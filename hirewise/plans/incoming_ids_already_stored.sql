-- Incoming hire lines whose first field is an id already stored.
WITH h AS (
  SELECT l.file_id, l.line_no,
         regexp_replace(split_part(CAST(l.content AS VARCHAR), ',', 1), '^\\xEF\\xBB\\xBF', '') AS f1
  FROM landing_lines l JOIN landing_files f USING (file_id)
  WHERE f.file_name = 'hired_employees.csv'
)
SELECT file_id, line_no, CAST(trim(f1) AS BIGINT) AS id FROM h
WHERE (regexp_full_match(f1, ' *[+-]?[0-9]+ *') AND try_cast(trim(f1) AS BIGINT) IS NOT NULL) AND CAST(trim(f1) AS BIGINT) IN (SELECT id FROM hired_employees)

-- Incoming dimension rows whose id is stored under a different name.
WITH raw AS (
  SELECT l.file_id, l.line_no, f.file_name, f.arrived_at, try(decode(l.content)) AS t0
  FROM landing_lines l JOIN landing_files f USING (file_id)
  WHERE f.file_name IN ('departments.csv', 'jobs.csv', 'hired_employees.csv')
), fl AS (
  SELECT file_id, line_no, file_name, arrived_at, t0 IS NULL AS bad_utf8,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(t0, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(t0, '\r$', '') END AS t
  FROM raw
), fx AS (
  SELECT *, string_split(t, ',') AS fs FROM fl
)
, b AS (
  SELECT file_name, file_id, line_no, CAST(trim(fs[1]) AS BIGINT) AS id, fs[2] AS incoming_name FROM fx
  WHERE NOT bad_utf8 AND file_name IN ('departments.csv', 'jobs.csv') AND len(fs) >= 2 AND (regexp_full_match(fs[1], ' *[+-]?[0-9]+ *') AND try_cast(trim(fs[1]) AS BIGINT) IS NOT NULL)
)
SELECT 'departments' AS dimension, b.file_id, b.line_no, b.id, d.department AS stored_name, b.incoming_name
FROM b JOIN departments d ON b.id = d.id
WHERE b.file_name = 'departments.csv' AND d.department IS DISTINCT FROM b.incoming_name
UNION ALL
SELECT 'jobs', b.file_id, b.line_no, b.id, j.job, b.incoming_name
FROM b JOIN jobs j ON b.id = j.id
WHERE b.file_name = 'jobs.csv' AND j.job IS DISTINCT FROM b.incoming_name

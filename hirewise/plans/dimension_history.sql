-- Every name each department and job id has carried, with the time it held.
WITH raw AS (
  SELECT l.file_id, l.line_no, f.file_name, f.arrived_at, regexp_replace(try(decode(l.content)), '\r$', '') AS t
  FROM landing_lines l JOIN landing_files f USING (file_id)
  WHERE f.file_name IN ('departments.csv', 'jobs.csv')
), fx AS (
  SELECT *, string_split(CASE WHEN line_no = 1 THEN regexp_replace(t, '^\x{FEFF}', '') ELSE t END, ',') AS fs
  FROM raw WHERE t IS NOT NULL
), delivered AS (
  SELECT replace(file_name, '.csv', '') AS dimension, try_cast(trim(fs[1]) AS BIGINT) AS id, fs[2] AS name,
         timezone('UTC', arrived_at) AS arrived_at
  FROM fx WHERE len(fs) >= 2 AND regexp_full_match(fs[1], ' *[+-]?[0-9]+ *') AND try_cast(trim(fs[1]) AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, try_cast(trim(fs[1]) AS BIGINT), arrived_at ORDER BY file_id DESC, line_no DESC) = 1
), seen AS (
  SELECT * FROM delivered
  UNION ALL SELECT 'departments', id, department, NULL FROM departments
  UNION ALL SELECT 'jobs', id, job, NULL FROM jobs
), changes AS (
  SELECT *, row_number() OVER w AS n, lag(name) OVER w AS before FROM seen
  WINDOW w AS (PARTITION BY dimension, id ORDER BY arrived_at NULLS FIRST)
)
SELECT dimension, id, name, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY dimension, id ORDER BY arrived_at NULLS FIRST) AS valid_to
FROM changes WHERE n = 1 OR name IS DISTINCT FROM before

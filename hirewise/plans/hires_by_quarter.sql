-- Hires of 2021 per department name and job title, split by quarter.
WITH h AS (
  SELECT *,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?')
          AND substr(datetime, 12, 2) < '24'
    THEN try_cast(substr(datetime, 1, 10) || ' '
                  || CASE WHEN length(datetime) >= 16 THEN substr(datetime, 12, 5) ELSE '00:00' END || ':'
                  || coalesce(nullif(regexp_extract(datetime, '^.{16}:(\d{2})', 1), ''), '00')
                  || coalesce(nullif(regexp_extract(datetime, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                  AS TIMESTAMPTZ) END AS ts
  FROM hired_employees
), c AS (
  SELECT d.department, j.job, (CAST(substr(h.datetime, 6, 2) AS INTEGER) - 1) // 3 + 1 AS q
  FROM h JOIN jobs j ON h.job_id = j.id LEFT JOIN departments d ON h.department_id = d.id
  WHERE h.ts IS NOT NULL AND year(timezone('UTC', h.ts)) = 2021
)
SELECT department, job,
       CAST(count(*) FILTER (WHERE q = 1) AS BIGINT) AS Q1,
       CAST(count(*) FILTER (WHERE q = 2) AS BIGINT) AS Q2,
       CAST(count(*) FILTER (WHERE q = 3) AS BIGINT) AS Q3,
       CAST(count(*) FILTER (WHERE q = 4) AS BIGINT) AS Q4
FROM c GROUP BY department, job
ORDER BY department NULLS FIRST, job NULLS FIRST

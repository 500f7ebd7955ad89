-- Departments whose 2021 hires exceed the mean over departments that hired in 2021.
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
), counts AS (
  SELECT d.id, d.department, CAST(count(*) AS BIGINT) AS total_hired
  FROM departments d JOIN h ON d.id = h.department_id
  WHERE h.ts IS NOT NULL AND year(timezone('UTC', h.ts)) = 2021
  GROUP BY d.id, d.department
)
SELECT id, department, total_hired FROM counts
WHERE total_hired > (SELECT avg(total_hired) FROM counts)
ORDER BY total_hired DESC, id

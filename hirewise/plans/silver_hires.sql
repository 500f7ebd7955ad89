-- Hires with parsed UTC hire time, UTC year and quarter from the written month.
WITH h AS (
  SELECT *,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?')
          AND substr(datetime, 12, 2) < '24'
    THEN try_cast(substr(datetime, 1, 10) || ' '
                  || CASE WHEN length(datetime) >= 16 THEN substr(datetime, 12, 5) ELSE '00:00' END || ':'
                  || coalesce(nullif(regexp_extract(datetime, '^.{16}:(\d{2})', 1), ''), '00')
                  || coalesce('.' || nullif(substr(regexp_extract(datetime, '^.{19}\.(\d+)', 1), 1, 6), ''), '')
                  || coalesce(nullif(regexp_extract(datetime, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                  AS TIMESTAMPTZ) END AS ts
  FROM hired_employees
)
SELECT id, name, datetime, department_id, job_id, timezone('UTC', ts) AS hire_ts,
       CAST(year(timezone('UTC', ts)) AS INTEGER) AS hire_year,
       CASE WHEN ts IS NOT NULL THEN CAST((CAST(substr(datetime, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) END AS hire_quarter
FROM h

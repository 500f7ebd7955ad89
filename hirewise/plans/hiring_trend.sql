-- Hires per department and month, with the running total and the same month a year before.
WITH h AS (
  SELECT department_id,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?')
          AND substr(datetime, 12, 2) < '24'
    THEN try_cast(substr(datetime, 1, 10) || ' '
                  || CASE WHEN length(datetime) >= 16 THEN substr(datetime, 12, 5) ELSE '00:00' END || ':'
                  || coalesce(nullif(regexp_extract(datetime, '^.{16}:(\d{2})', 1), ''), '00')
                  || coalesce(nullif(regexp_extract(datetime, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                  AS TIMESTAMPTZ) END AS ts
  FROM hired_employees
), counted AS (
  SELECT d.id, d.department, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month
  FROM h JOIN departments d ON h.department_id = d.id WHERE ts IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM counted
), cells AS (
  SELECT d.id, d.department, m.month,
         (SELECT count(*) FROM counted c WHERE c.id = d.id AND c.month = m.month) AS hires
  FROM (SELECT DISTINCT id, department FROM counted) d CROSS JOIN months m
)
SELECT a.id, a.department, a.month, a.hires,
       CAST((SELECT sum(b.hires) FROM cells b WHERE b.id = a.id AND b.month <= a.month) AS BIGINT) AS total_hires,
       (SELECT b.hires FROM cells b WHERE b.id = a.id AND b.month = a.month - INTERVAL 1 YEAR) AS hires_year_before
FROM cells a

-- Hires stored more than once with equal content (NULL equal to NULL).
WITH g AS (
  SELECT id, min(id) OVER w AS first_id, count(*) OVER w AS group_size FROM hired_employees
  WINDOW w AS (PARTITION BY name, datetime, department_id, job_id)
)
SELECT id, first_id, CAST(group_size AS BIGINT) AS group_size FROM g WHERE group_size > 1

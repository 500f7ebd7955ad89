WITH sure AS (
    SELECT job_id, any_value(department_id) AS department_id, count(*) AS n
    FROM hired_employees
    WHERE department_id IS NOT NULL
    GROUP BY job_id
    HAVING count(DISTINCT department_id) = 1
)
SELECT h.id, h.job_id, s.department_id AS inferred_department_id, coalesce(s.n, 0) AS supporting_hires
FROM hired_employees h LEFT JOIN sure s ON h.job_id = s.job_id
WHERE h.department_id IS NULL

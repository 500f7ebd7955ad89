-- Distinct departments and hires per job id.
SELECT job_id, CAST(count(DISTINCT department_id) AS BIGINT) AS department_count, CAST(count(*) AS BIGINT) AS hires
FROM hired_employees GROUP BY job_id

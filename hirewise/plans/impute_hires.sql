-- Hires with missing values filled by fixed defaults.
SELECT id,
       CASE WHEN name IS NULL OR name = '' THEN 'Unknown' ELSE name END AS name,
       CASE WHEN datetime IS NULL OR datetime = '' THEN '2020-12-31' ELSE datetime END AS datetime,
       coalesce(department_id, 0) AS department_id, coalesce(job_id, 0) AS job_id
FROM hired_employees

-- Names held by two or more ids in each dimension.
SELECT 'departments' AS dimension, department AS name, CAST(count(*) AS BIGINT) AS id_count, list(id ORDER BY id) AS ids
FROM departments WHERE department IS NOT NULL GROUP BY department HAVING count(*) > 1
UNION ALL
SELECT 'jobs', job, count(*), list(id ORDER BY id) FROM jobs WHERE job IS NOT NULL GROUP BY job HAVING count(*) > 1

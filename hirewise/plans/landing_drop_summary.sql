-- Per drop: files, routed files, zero-byte files, lines and arrival window.
WITH n AS (SELECT file_id, count(*) AS n_lines FROM landing_lines GROUP BY file_id)
SELECT f.drop_id, f.drop_name, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE f.file_name IN ('departments.csv', 'jobs.csv', 'hired_employees.csv')) AS BIGINT) AS routed_files,
       CAST(count(*) FILTER (WHERE n.n_lines IS NULL) AS BIGINT) AS empty_files,
       CAST(coalesce(sum(n.n_lines), 0) AS BIGINT) AS lines,
       timezone('UTC', min(f.arrived_at)) AS first_arrival, timezone('UTC', max(f.arrived_at)) AS last_arrival
FROM landing_files f LEFT JOIN n USING (file_id) GROUP BY f.drop_id, f.drop_name

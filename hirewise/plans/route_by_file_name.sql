-- Target table of each landing file by exact name.
SELECT file_id, CASE file_name WHEN 'departments.csv' THEN 'departments' WHEN 'jobs.csv' THEN 'jobs'
                               WHEN 'hired_employees.csv' THEN 'hired_employees' END AS target_table
FROM landing_files

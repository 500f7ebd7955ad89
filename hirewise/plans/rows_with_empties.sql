-- Hires with an empty string in a text column.
SELECT * FROM hired_employees WHERE name = '' OR datetime = ''

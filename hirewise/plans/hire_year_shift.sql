-- Hires whose UTC year differs from the written year.
WITH h AS (
  SELECT *,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?')
          AND substr(datetime, 12, 2) < '24'
    THEN try_cast(substr(datetime, 1, 10) || ' '
                  || CASE WHEN length(datetime) >= 16 THEN substr(datetime, 12, 5) ELSE '00:00' END || ':'
                  || coalesce(nullif(regexp_extract(datetime, '^.{16}:(\d{2})', 1), ''), '00')
                  || coalesce(nullif(regexp_extract(datetime, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                  AS TIMESTAMPTZ) END AS ts
  FROM hired_employees
)
SELECT id, datetime, CAST(substr(datetime, 1, 4) AS INTEGER) AS written_year,
       CAST(year(timezone('UTC', ts)) AS INTEGER) AS utc_year
FROM h WHERE ts IS NOT NULL AND year(timezone('UTC', ts)) <> CAST(substr(datetime, 1, 4) AS INTEGER)

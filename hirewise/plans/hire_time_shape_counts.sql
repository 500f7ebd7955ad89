-- Number of hires per shape of hire-time text.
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
), v AS (
  SELECT *, CAST(year(timezone('UTC', ts)) AS INTEGER) AS y,
         CAST((CAST(substr(datetime, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS q
  FROM h WHERE ts IS NOT NULL
)
SELECT shape, CAST(count(*) AS BIGINT) AS hires FROM (
  SELECT CASE WHEN datetime IS NULL THEN 'null' WHEN datetime = '' THEN 'empty'
              WHEN ts IS NULL THEN 'invalid' WHEN datetime LIKE '%Z' THEN 'utc'
              WHEN regexp_matches(datetime, '[+-]\d{2}:\d{2}$') THEN 'offset'
              WHEN length(datetime) > 10 THEN 'local' ELSE 'date' END AS shape
  FROM h) GROUP BY shape

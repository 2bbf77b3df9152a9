-- uses: records
WITH texts AS (SELECT dateTimeEffective AS text FROM records UNION SELECT dateEmise FROM records)
SELECT text, try_cast(text || CASE WHEN length(text) = 10 THEN 'T00:00:00Z'
  WHEN regexp_matches(text, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ) AS instant
FROM texts
WHERE regexp_full_match(text,
  '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?')

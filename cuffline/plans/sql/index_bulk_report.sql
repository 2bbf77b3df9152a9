-- uses: index_schema_check
WITH cut AS (
  SELECT *, (row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 999) // 1000 AS n
  FROM index_schema_check)
SELECT msg_partition, n AS bulk_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
  count(*) - count(failed_field) AS succeeded, count(failed_field) AS failed,
  coalesce(list(id || ':' || failed_field ORDER BY msg_offset) FILTER (failed_field IS NOT NULL),
    [])[1:5] AS first_failures
FROM cut GROUP BY ALL

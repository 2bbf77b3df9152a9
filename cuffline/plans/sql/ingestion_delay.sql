-- uses: records, readable_dates
WITH delays AS (
  SELECT day, (epoch_us(received_at) - epoch_us(instant)) / 1e6 AS delay
  FROM records LEFT JOIN readable_dates ON text = dateTimeEffective)
SELECT day,
  CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'future' WHEN delay < 5 THEN 'live'
       WHEN delay < 3600 THEN 'minutes' WHEN delay < 86400 THEN 'hours' ELSE 'days' END AS band,
  count(*) AS observations, avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM delays GROUP BY ALL

-- uses: records
WITH timed AS (SELECT *, epoch_us(received_at) // 3600000000 AS hour FROM records),
hours AS (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM timed)
SELECT to_timestamp(hour * 3600) AS hour_start, count(*) FILTER (NOT anomalie_detectee) AS normal,
  count(*) FILTER (anomalie_detectee) AS abnormal, avg(anomalie_detectee::INT) AS abnormal_share
FROM hours LEFT JOIN timed USING (hour) GROUP BY hour

-- uses: records, index_schema_check
SELECT r.*, effective_at, failed_field, 'observations-' || strftime(day, '%Y.%m.%d') AS index_name,
  coalesce(arrival = max(arrival) FILTER (failed_field IS NULL)
    OVER (PARTITION BY day, r.id), false)
    AS is_indexed
FROM records r JOIN index_schema_check USING (msg_partition, msg_offset)

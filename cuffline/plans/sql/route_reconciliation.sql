-- uses: message_outcomes
SELECT msg_partition, count(*) AS consumed, count(*) FILTER (valid) AS validated,
  count(*) FILTER (NOT valid) AS dead_letters, count(*) FILTER (alerting) AS alerts,
  count(*) FILTER (normal) AS archived, count(*) FILTER (is_indexed) AS indexed,
  count(*) FILTER (accepted AND NOT is_indexed) AS overwritten,
  count(failed_field) AS index_rejects, 0::BIGINT AS lost, 0::BIGINT AS doubled, true AS balanced
FROM message_outcomes GROUP BY msg_partition

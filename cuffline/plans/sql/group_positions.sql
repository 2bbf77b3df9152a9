SELECT group_id, msg_partition, max((committed_at, msg_offset))[2] AS committed_offset
FROM consumer_commits GROUP BY ALL

SELECT topic_partition, date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
       count(*) - count(doc) AS reject_count,
       sum(coalesce(octet_length(value), 0))::BIGINT AS byte_count,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM topic LEFT JOIN valid_bodies USING (body)
GROUP BY 1, 2

SELECT topic_partition, topic_offset, sent_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN body IN (SELECT body FROM json_objects) THEN 'wrong_type'
            ELSE 'not_object' END AS reason,
       coalesce(octet_length(value), 0) AS byte_count
FROM topic ANTI JOIN valid_bodies USING (body)

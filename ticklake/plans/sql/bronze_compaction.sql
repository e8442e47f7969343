SELECT split_part(object_key, '/', 2) AS folder,
       try_cast(regexp_extract(split_part(object_key, '/', 3), '^\d{4}-\d\d-\d\d') AS DATE)
           AS arrival_date,
       count(*) AS object_count, sum(strlen(body))::BIGINT AS byte_count,
       min(object_key) AS first_key, max(object_key) AS last_key
FROM reachable_objects
GROUP BY 1, 2

WITH audited AS (
    SELECT object_key, doc IS NOT NULL AS is_valid,
           if(is_valid, coalesce(nullif(symbol, ''), 'UNKNOWN'), NULL) AS expected_folder
    FROM bronze_objects LEFT JOIN valid_bodies USING (body)
)
SELECT object_key,
       CASE WHEN object_key NOT IN (SELECT object_key FROM reachable_objects) THEN 'unreachable'
            WHEN NOT is_valid THEN 'bad_body'
            WHEN split_part(object_key, '/', 2) <> expected_folder THEN 'misfiled' END AS problem,
       expected_folder
FROM audited
WHERE problem IS NOT NULL

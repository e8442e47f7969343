SELECT field.key AS field_name,
       CASE WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS json_type,
       count(*) AS object_count, min(object_key) AS example_key,
       field.key IN ('symbol', 'timestamp', 'open', 'high', 'low', 'close', 'volume')
           AS is_tick_field
FROM bronze_objects JOIN json_objects USING (body), json_each(doc) AS field
GROUP BY 1, 2

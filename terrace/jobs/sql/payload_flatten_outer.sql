-- Uses: etl_buffer AS raw, documents
-- An object's keys are put in order, as Spark writes them.
SELECT etl_name, captured_at, ts_sent,
    if(is_array, step, NULL)::INTEGER AS element_index, if(is_array, NULL, step) AS element_key,
    CASE json_type(element) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(element))
    END AS element_type,
    CASE WHEN json_type(element) = 'OBJECT'
        THEN concat('{', array_to_string([concat(to_json(name), ':', json_extract(element, '/' || name))
            FOR name IN list_sort(json_keys(element))], ','), '}')
        ELSE element::VARCHAR END AS element_json
FROM (
    SELECT *, json_extract(payload, '/' || step) AS element
    FROM (
        SELECT etl_name, captured_at, json_extract(doc, '$.payload') AS payload,
            if(json_type(doc, '$.ts_sent') = 'VARCHAR', doc ->> '$.ts_sent', NULL) AS ts_sent,
            json_type(payload) = 'ARRAY' AS is_array,
            unnest(CASE
                WHEN json_array_length(payload) > 0
                    THEN range(json_array_length(payload)::BIGINT)::VARCHAR[]
                WHEN len(json_keys(payload)) > 0 THEN json_keys(payload)
                ELSE [NULL] END) AS step
        FROM documents))

-- The records of each landed file that aren't blank.
SELECT * FROM (
    SELECT file_path, feed, store_id, generate_subscripts(records, 1) AS line_no, unnest(records) AS src
    FROM (
        SELECT DISTINCT file_path, feed, store_id,
            CASE WHEN feed = 'targets' THEN [body] ELSE regexp_split_to_array(body, '\r?\n') END AS records
        FROM landing_files))
WHERE regexp_matches(src, '[^ \t\r\n]')

SELECT object_key, strlen(file_text) AS local_bytes, size_bytes AS stored_bytes,
       CASE WHEN size_bytes IS NULL THEN 'unpublished'
            WHEN file_text IS NULL THEN 'orphan'
            WHEN size_bytes <> local_bytes THEN 'size_differs'
            WHEN NOT regexp_full_match(coalesce(etag, ''), '[0-9a-f]{32}') THEN 'unverified'
            WHEN etag <> md5(file_text) THEN 'content_differs'
            ELSE 'same' END AS verdict
FROM (SELECT 'raw/' || file_path AS object_key, file_text FROM snapshot_files)
FULL JOIN (SELECT * FROM store_objects WHERE starts_with(object_key, 'raw/')) USING (object_key)

SELECT 'raw/' || file_path AS object_key, strlen(file_text) AS local_bytes, size_bytes AS stored_bytes,
       CASE WHEN size_bytes IS NULL THEN 'upload' WHEN size_bytes = local_bytes THEN 'skip' ELSE 'replace' END
           AS action
FROM snapshot_files LEFT JOIN store_objects o ON o.object_key = 'raw/' || file_path

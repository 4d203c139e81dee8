SELECT path, split_part(path, '/', 1) AS label, split_part(path, '/', 2) AS file_name,
       length(hex(content)) // 2 AS size_bytes, modified_at
FROM image_files WHERE regexp_full_match(path, '[^/]+/[^/]+')

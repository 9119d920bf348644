SELECT file_path, split_part(file_path, '/', -1) AS file_name, modified_at,
       octet_length(file_bytes) AS size_bytes,
       nullif(first_value(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path),
              file_path) AS copy_of
FROM inbox_files
WHERE contains(file_name, 'Movimiento AP')

SELECT file_path, regexp_replace(string_split(file_path, '/')[-1], '^.*_([^_]+)_.*$', '\1') AS token
FROM tariff_lines

SELECT DISTINCT file_name, sha256(body) AS body_sha256, strlen(body) AS size_bytes
FROM match_files
WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/') AND body IS NOT NULL

-- uses: file_versions
SELECT * EXCLUDE (content), octet_length(content) AS size_bytes, sha256(content) AS sha256 FROM file_versions

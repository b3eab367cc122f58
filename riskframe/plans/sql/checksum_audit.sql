-- Each registered artifact against its recorded SHA-256.
SELECT m.model_name, m.model_version, m.artifact_path, m.artifact_sha256 AS expected, f.actual,
       CASE WHEN m.artifact_sha256 IS NULL OR m.artifact_sha256 = '' THEN 'missing_checksum'
            WHEN f.actual IS NULL THEN 'missing_file'
            WHEN f.actual <> m.artifact_sha256 THEN 'mismatch'
            ELSE 'ok' END AS status
FROM risk_models m
LEFT JOIN (SELECT path, sha256(content) AS actual FROM artifact_files) f ON f.path = m.artifact_path

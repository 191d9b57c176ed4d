WITH run_files AS (
    SELECT *, split_part(object_key, '/', 1) AS deployment, split_part(object_key, '/', 3) AS model_version,
           object_key = deployment || '/artifacts/' || model_version || '/metadata.json' AS is_metadata,
           object_key = deployment || '/artifacts/' || model_version || '/model_bundle' AS is_bundle
    FROM artifact_files
    WHERE regexp_matches(object_key, '^[^/]+/artifacts/[0-9]{8}T[0-9]{6}/')
), runs AS (
    SELECT deployment, model_version, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
           max(written_at) AS last_written_at,
           max(object_key) FILTER (is_bundle) AS model_path,
           max(object_key) FILTER (is_metadata) AS metadata_path,
           max(written_at) FILTER (is_metadata) AS published_at,
           max(body) FILTER (is_metadata AND json_valid(body)) AS record
    FROM run_files
    GROUP BY deployment, model_version
)
SELECT *,
       CASE WHEN metadata_path IS NULL THEN 'no_metadata'
            WHEN model_path IS NULL THEN 'no_bundle'
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_extract_string(record, '$.model_version') IS DISTINCT FROM model_version THEN 'wrong_version'
            ELSE 'complete' END AS state
FROM runs

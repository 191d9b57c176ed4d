-- uses: run_folders
SELECT deployment, model_version,
       CASE WHEN json_type(record, '$.trained_at') = 'VARCHAR' THEN json_extract_string(record, '$.trained_at') END
           AS trained_at,
       model_path, metadata_path
FROM run_folders
WHERE state = 'complete'
QUALIFY model_version = max(model_version) OVER (PARTITION BY deployment)

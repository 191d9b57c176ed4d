-- uses: run_folders
SELECT deployment, model_version, state, file_count, total_bytes, last_written_at FROM run_folders

-- uses: pending_files
SELECT DISTINCT source_system, parent_batch_id AS batch_id, file_id, publish_tablename FROM pending_files

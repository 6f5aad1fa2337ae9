SELECT run_id, publish_count, file_id, conf_id, status_new, s3_path, file_name, message, target_table
FROM (SELECT run_id, file_id, status AS status_new, min(conf_id) AS conf_id FROM load_results GROUP BY ALL)
JOIN load_results USING (run_id, file_id, conf_id)

"""Declared schemas of the control tables and of the shipment, account and visit tables."""

# Trailing lineage columns shared by all published and target tables.
_LINEAGE_DDL = "del_flg string, data_src_nm string, batch_id string, file_id bigint, published_at timestamp_ntz"
LINEAGE_COLUMNS = tuple(column.split()[0] for column in _LINEAGE_DDL.split(","))

_SHIPMENTS_DDL = f"""
    shipment_id bigint, line_no int, account_id bigint, product_code string, ship_date date,
    quantity int, net_amount decimal(14,2), lot_number string, {_LINEAGE_DDL}"""

_ACCOUNTS_DDL = f"""
    account_id bigint, account_name string, account_type string,
    address struct<street:string,city:string,postal_code:string>, segments array<string>,
    credit_limit decimal(14,2), {_LINEAGE_DDL}"""

CONTROL_SCHEMAS = {
    "file_log": """
        file_id bigint, file_name string, parent_batch_id string, source_system string,
        pattern_name string, file_bytes bigint, received_at timestamp_ntz""",
    "ingestion_log": """
        file_id bigint, batch_id string, data_source string, curated_status string,
        published_status string, published_location string, published_at timestamp_ntz,
        target_status string, target_location string, target_completed_at timestamp_ntz,
        target_record_count bigint, target_message string""",
    "load_config": """
        configuration_id bigint, source_object_name string, file_name string, domain string,
        sub_domain string, curated_tablename string, publish_tablename string, source_system string,
        primary_key string, full_or_incremental_load string, s3_publish_path string,
        s3_curated_path string, active_flag string""",
    "replicate_map": """
        source_schema string, source_table string, target_schema string, target_table string,
        target_kind string, s3_location string, data_load_flag string, source_system string,
        sub_domain string, partition_column string, truncate_load_flag string, conditions string,
        frequency string, overwrite_flag string, deepcopy_flag string, source_columns string,
        del_flg string""",
}

HISTORY_SCHEMAS = {
    "workflow_runs": """
        run_id bigint, workflow_name string, started_at timestamp_ntz, run_state string,
        batch_id string, source_system string, process_name string, vendor_bucket string,
        publish_bucket string, environment string, secret_name string""",
    "load_results": """
        run_id bigint, source_system string, batch_id string, conf_id bigint, publish_count bigint,
        file_id bigint, status string, file_name string, s3_path string, message string,
        target_table string, write_seconds double, finished_at timestamp_ntz""",
}

PUBLISHED_SCHEMAS = {
    "pub_shipments": _SHIPMENTS_DDL,
    "pub_accounts": _ACCOUNTS_DDL,
    "pub_visits": f"""
        visit_id bigint, account_id bigint, rep_code string, channel string,
        started_at timestamp_ntz, duration_min int, notes string, {_LINEAGE_DDL}""",
}

TARGET_SCHEMAS = {
    "tgt_shipments": _SHIPMENTS_DDL,
    "tgt_accounts": _ACCOUNTS_DDL,
    "tgt_visits": f"""
        visit_id bigint, account_id bigint, channel string, visit_date date, duration_min int,
        summary string, {_LINEAGE_DDL}""",
}

SCHEMAS = CONTROL_SCHEMAS | HISTORY_SCHEMAS | PUBLISHED_SCHEMAS | TARGET_SCHEMAS

# Each subject identifies a table pair: pub_<subject> and tgt_<subject>.
SUBJECTS = ("shipments", "accounts", "visits")

# Business keys within one slice.
SHIPMENT_KEY = ("shipment_id", "line_no")
ACCOUNT_KEY = ("account_id",)
VISIT_KEY = ("visit_id",)

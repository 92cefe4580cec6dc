"""Column and schema definitions shared by files, tables, requests and models."""

# Model input features, in the order they appear in CSV files and scoring requests.
FEATURES = ("time_s", *(f"v{number}" for number in range(1, 29)), "amount")
# 1 for fraud, 0 for a legitimate transaction.
CLASS_COLUMN = "txn_class"
# The header line of a labelled CSV file.
CSV_HEADER = ("Time", *(f"V{number}" for number in range(1, 29)), "Amount", "Class")

LABELLED_ROW_SCHEMA = ", ".join(
    [*(f"{name} double" for name in FEATURES), f"{CLASS_COLUMN} int"]
)

TABLE_SCHEMAS = {
    # Labelled transactions, typed but not validated. Rows with the same txn_id are duplicates.
    "card_txns": f"txn_id bigint, batch_id bigint, {LABELLED_ROW_SCHEMA}",
    # Files uploaded to the landing zone. A later upload of a key overwrites the earlier one.
    "uploads": "upload_id bigint, object_key string, uploaded_at timestamp",
    # Raw lines of the uploaded files. Line 1 is the header.
    "csv_lines": "upload_id bigint, line_no bigint, line_text string",
    # Requests to the scoring service. Rows with the same request_id are duplicates.
    "score_requests": "request_id bigint, received_at timestamp, caller string, body string",
    # Fitted models: scaler statistics and the mapping from label indices 0 and 1 to classes.
    "saved_models": (
        "model_id bigint, saved_at timestamp, stage_uids array<string>, "
        "feature_means array<double>, feature_stds array<double>, class_order array<int>"
    ),
    # Decision trees of each model. Nodes are indexed by position, the root is 0, and a leaf has feature_no -1.
    "forest_trees": (
        "model_id bigint, tree_no int, nodes array<struct<feature_no: int, threshold: double, "
        "left_no: int, right_no: int, weight_0: double, weight_1: double>>"
    ),
    # Object listing of the buckets that hold raw files, processed datasets and models.
    "store_objects": "bucket_name string, object_key string, size_bytes bigint, modified_at timestamp",
    # Event notifications from those buckets, with URL-encoded keys.
    "bucket_events": (
        "message_id bigint, delivered_at timestamp, records array<struct<event_name: string, "
        "event_time: timestamp, bucket_name: string, object_key: string, size_bytes: bigint>>"
    ),
    # Launch arguments of each training run.
    "job_runs": (
        "run_id bigint, job_name string, started_at timestamp, "
        "input_uri string, processed_uri string, model_uri string, trigger_uri string"
    ),
    # Model files staged by training runs before publishing.
    "staged_files": "run_id bigint, rel_path string, size_bytes bigint",
}

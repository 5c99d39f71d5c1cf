"""Column names and table schemas shared across jobs."""

LABEL_TYPES = {"make": "string", "model": "string", "year": "int", "body": "string"}
LABELS = tuple(LABEL_TYPES)
RECORD_COLUMNS = ("vin", *LABELS)

# Hyperparameter columns that identify a candidate, in tie-breaking order.
CANDIDATE_COLUMNS = ("vectorizer", "learning_rate", "depth", "iterations")

RECORD_SCHEMA = ", ".join(
    ["vin string", *(f"{label} {dtype}" for label, dtype in LABEL_TYPES.items())]
)
CANDIDATE_SCHEMA = "vectorizer string, learning_rate double, depth int, iterations int"
GRID_SCHEMA = "struct<vectorizer: array<string>, learning_rate: array<double>, depth: array<int>, iterations: array<int>>"

# Timestamps are UTC values stored as timestamp_ntz, so results do not depend on the session time zone.
TABLE_SCHEMAS = {
    # Labelled records as reported by suppliers. Only record_id is unique; it defines the record order.
    "vin_records": f"record_id bigint, {RECORD_SCHEMA}, reported_at timestamp_ntz",
    # Source CSV files, one row per line. The first line of each file is its header.
    "feed_lines": "file_name string, line_no bigint, line string",
    # Prepared training examples.
    "training_pairs": "pair_id bigint, vin string, model string",
    # Scoring requests with their JSON payloads. A request can be delivered more than once.
    "predict_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    # Responses served by deployed runs. VINs and predictions are aligned by position.
    "served_responses": (
        "response_id bigint, run_id string, served_at timestamp_ntz, "
        "reply struct<vins: array<string>, predictions: array<string>>"
    ),
    # One row per training run, with its hyperparameter grid.
    "training_runs": (
        "run_id string, experiment string, label_name string, started_at timestamp_ntz, "
        f"status string, n_splits int, grid {GRID_SCHEMA}"
    ),
    # Accuracy of every candidate on every inner fold, and of the best candidate on each outer fold.
    "inner_scores": f"run_id string, outer_fold int, inner_fold int, {CANDIDATE_SCHEMA}, accuracy double",
    "outer_scores": f"run_id string, outer_fold int, {CANDIDATE_SCHEMA}, accuracy double",
    # Vehicle model mappings: stage 1 normalizes spellings, stage 2 maps models to families.
    "label_mappings": "stage int, old_label string, new_label string",
    # Manually maintained groups of spelling variants. A higher group_id is more recent.
    "label_groups": "group_id bigint, label_name string, group_label string, members array<string>",
    # Lookup from manufacturer prefix (WMI) to make.
    "wmi_makes": "wmi string, make string",
    # The hierarchy of makes, families, models and versions.
    "label_tree": "node string, parent string",
}

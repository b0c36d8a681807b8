"""Explicit schemas for the input tables. No job uses schema inference."""

CSV_RECORDS = "file_name string, record_no long, record_text string"

# Bronze stores timestamps as ISO-8601 strings, so unparseable values are preserved as received.
BRONZE_COMMENTS = "id long, texto string, sentimiento string, ingested_at string"

DATED_COMMENTS = "id long, texto string, sentimiento string, fecha string"

COMMENT_STREAM = "line_id long, value string, ingested_at string, received_at timestamp"

PREDICT_REQUESTS = "request_id long, body string"

# The eight fields of a prediction record. A stored record, called a document, also has a storage id.
RECORD_FIELDS = {
    "comment_id": "long",
    "text_original": "string",
    "text_clean": "string",
    "prediction": "string",
    "confidence": "double",
    "probabilities": "map<string,double>",
    "ingested_at": "timestamp",
    "model_version": "string",
}

RECORD = ", ".join(f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items())

PREDICTIONS = f"storage_id string, {RECORD}"

PREDICTION_BATCHES = "batch_id long, row_no long, doc_json string"

QUERY_REQUESTS = (
    "request_id long, endpoint string, sentiment string, from_date string, to_date string, "
    "page_limit string, page_cursor string"
)

STOP_WORDS = "word string, lang string"

TRAINING_RUNS = (
    "model_version string, f1_score double, accuracy double, trained_at string, "
    "train_rows long, test_rows long"
)

INPUT_TABLES = {
    "csv_records": CSV_RECORDS,
    "bronze_comments": BRONZE_COMMENTS,
    "dated_comments": DATED_COMMENTS,
    "comment_stream": COMMENT_STREAM,
    "predict_requests": PREDICT_REQUESTS,
    "predictions": PREDICTIONS,
    "prediction_batches": PREDICTION_BATCHES,
    "query_requests": QUERY_REQUESTS,
    "stop_words": STOP_WORDS,
    "training_runs": TRAINING_RUNS,
}

"""Declared schemas of every input and output, as DDL strings."""

PAIR_KEY = ["user_id", "business_id"]

RATINGS = "user_id STRING, business_id STRING, stars DOUBLE"
REQUESTS = "request_no BIGINT, user_id STRING, business_id STRING, stars DOUBLE"
USERS = (
    "user_id STRING, average_stars DOUBLE, review_count BIGINT, useful BIGINT, fans BIGINT, "
    "compliment_note BIGINT, compliment_hot BIGINT"
)
BUSINESSES = "business_id STRING, stars DOUBLE, review_count BIGINT, is_open INT, attributes MAP<STRING, STRING>"
PREDICTIONS = "user_id STRING, business_id STRING, prediction DOUBLE"
SCORES = "score_no BIGINT, scorer STRING, user_id STRING, business_id STRING, prediction DOUBLE"
FEED = "event_id BIGINT, user_id STRING, business_id STRING, stars DOUBLE, rated_at TIMESTAMP, received_at TIMESTAMP"
LINES = "line_id BIGINT, file_name STRING, line_text STRING"

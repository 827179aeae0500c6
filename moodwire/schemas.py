"""Explicit schemas for the input tables. No job relies on schema inference."""

TOPIC_RECORDS = (
    "log_offset BIGINT, partition_no BIGINT, appended_at TIMESTAMP_NTZ, "
    "msg_key BINARY, value BINARY"
)

# Sort columns that define the delivery order of topic records. The last two form the record key.
DELIVERY_ORDER = ("appended_at", "partition_no", "log_offset")

TABLES = {
    "posts": (
        "post_id BIGINT, user_id BIGINT, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "text STRING, lang STRING, favorite_count INT, retweet_count INT, followers_count INT, "
        "reply_to_id BIGINT, repost_of_id BIGINT, repost_of_user_id BIGINT, "
        "place STRUCT<country: STRING, region: STRING>"
    ),
    "topic_records": TOPIC_RECORDS,
    "feed_lines": "line_id BIGINT, connection_id BIGINT, received_at TIMESTAMP_NTZ, message STRING",
    "export_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "count_messages": "run_id BIGINT, appended_at TIMESTAMP_NTZ, value STRING",
    "run_messages": "run_id BIGINT, appended_at TIMESTAMP_NTZ, value STRING",
    "saved_offsets": (
        "run_id BIGINT, partition_no BIGINT, saved_at TIMESTAMP_NTZ, next_offset BIGINT"
    ),
    "engagement_updates": (
        "post_id BIGINT, seen_at TIMESTAMP_NTZ, favorite_count INT, retweet_count INT"
    ),
    "labeled_sentences": "sentence_id BIGINT, text STRING, label INT",
    "lexicon": "word STRING, weight INT",
    "lexicon_edits": "edit_id BIGINT, word STRING, weight INT",
    "keyword_rules": "rule_id BIGINT, term STRING, label STRING",
    "model_weights": "token STRING, w0 INT, w1 INT, w2 INT, w3 INT, w4 INT",
}

# Non-null sort columns that define the arrival order of rows in each captured stream.
ARRIVAL_ORDER = {
    "posts": ("received_at", "post_id"),
    "topic_records": DELIVERY_ORDER,
    "feed_lines": ("received_at", "line_id"),
    "count_messages": ("appended_at",),
    "engagement_updates": ("seen_at",),
}

"""Schemas and key columns of the input tables."""

MESSAGE_SCHEMA = (
    "topic STRING, partition_id INT, msg_offset BIGINT, msg_key STRING, msg_value STRING, "
    "arrived_at TIMESTAMP, sent_at TIMESTAMP"
)
RAW_MESSAGE_SCHEMA = (
    "topic STRING, partition_id INT, msg_offset BIGINT, key_bytes BINARY, value_bytes BINARY, "
    "arrived_at TIMESTAMP"
)
STORE_ENTRY_SCHEMA = "store_key STRING, store_value STRING"
COMMIT_SCHEMA = (
    "commit_id BIGINT, layout STRING, group_id STRING, topic STRING, partition_id INT, "
    "from_offset BIGINT, until_offset BIGINT, committed_at TIMESTAMP"
)
SUBSCRIPTION_SCHEMA = "group_id STRING, topic STRING, layout STRING, reset_policy STRING, subscribed_at TIMESTAMP"
DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

TABLE_SCHEMAS = {
    "message_log": MESSAGE_SCHEMA,
    "raw_messages": RAW_MESSAGE_SCHEMA,
    "kv_entries": STORE_ENTRY_SCHEMA,
    "tree_nodes": STORE_ENTRY_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    "subscriptions": SUBSCRIPTION_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}

PARTITION_COLUMNS = ["topic", "partition_id"]
MESSAGE_ID_COLUMNS = [*PARTITION_COLUMNS, "msg_offset"]
GROUP_PARTITION_COLUMNS = ["group_id", *PARTITION_COLUMNS]

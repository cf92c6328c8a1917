"""Explicit schemas for all input tables. Schemas are never inferred from files.

``seq`` is the arrival sequence number, comparable across ``messages``, ``block_updates`` and
``word_updates``. ``ts`` is the producer timestamp and may be out of order relative to ``seq``.
"""

SCHEMAS = {
    "messages": (
        "seq bigint, ts timestamp, record_key string, content string, receiver string,"
        " sender string, blocked boolean"
    ),
    "block_updates": (
        "seq bigint, ts timestamp, record_key string, user_name string,"
        " blocked_users array<string>"
    ),
    "word_updates": "seq bigint, ts timestamp, word string, banned boolean",
    "topic_records": (
        "topic string, partition_id int, record_offset bigint, ts timestamp, key_bytes binary,"
        " value_bytes binary"
    ),
    "user_quotas": "user_name string, quota int",
    "word_batches": (
        "batch_id bigint, ts timestamp, ban_words array<string>, lift_words array<string>"
    ),
    "stored_block_lists": "record_key string, user_name string, blocked_users array<string>",
    "stored_word_flags": "word string, banned boolean, last_seq bigint",
    "receipts": "seq bigint, finished_ts timestamp, record_key string",
    "message_reviews": "seq bigint, abusive boolean, held_out boolean",
    "documents": "doc_id bigint, text string",
}

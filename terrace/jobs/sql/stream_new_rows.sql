SELECT * FROM raw_targets WHERE loaded_at >= '2024-07-22'

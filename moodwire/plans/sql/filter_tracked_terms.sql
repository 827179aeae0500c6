SELECT line_id, message FROM ${tracked_feed}

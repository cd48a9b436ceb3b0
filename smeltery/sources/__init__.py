"""Source data readers and warehouse table storage."""

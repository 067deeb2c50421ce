"""Incremental batch loads into stored panels. Every load is idempotent."""

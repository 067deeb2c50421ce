"""Fault-tolerant Parquet writes that let a job restart safely after any interruption."""

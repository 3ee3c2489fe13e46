"""Structured Streaming jobs: feed ingest, transaction scoring and service metrics.

Each job is a function that takes a streaming DataFrame and output locations and
starts a query with its own checkpoint, so a stopped job restarts where it left
off with no lost or repeated output rows (file sinks are exactly-once).
"""

"""Structured Streaming jobs.

Each job stores its checkpoint in its output directory, so restarting it with the same output resumes
it. No job sets a watermark: late rows are never dropped, and previously seen IDs are kept in the
RocksDB state store, which is disk-backed and distributed across the cluster.
"""

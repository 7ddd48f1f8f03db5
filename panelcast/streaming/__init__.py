"""Structured Streaming jobs that incrementally update stored tables.

Each job keeps its tables and checkpoint in one directory, and resumes from that checkpoint when restarted on the
same directory. An interrupted micro-batch is replayed, which is safe because writes are idempotent.
"""

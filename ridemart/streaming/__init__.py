"""Structured Streaming jobs that keep bronze, silver and daily indicators current as data lands.

Streams read landed Parquet or landed ride files with a checkpoint, so a restart resumes where
the last committed micro-batch ended.  Tables that must reflect corrections (a ride moving to
another date) are maintained with ``foreachBatch`` merges instead of streaming aggregations,
which cannot retract a row once counted and would drop late rows behind a watermark.
"""

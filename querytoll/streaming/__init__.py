"""Structured Streaming jobs that process the feeds incrementally as the collector adds files.

Each is available as a function that starts a query on a streaming DataFrame from any source, and as a ready-made
job that processes the files in a data folder and returns the stored result. When restarted with the same
output folder, a job resumes where it left off.

State that is bounded by a watermark or by calendar time lives in Spark's state store. State that grows with the log,
because arbitrarily late rows are accepted, lives in a date-partitioned table, and each micro-batch reads and
rewrites only the affected partitions.
"""

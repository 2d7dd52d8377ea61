"""Idempotent batch jobs that persist results to an output directory. Each can be safely interrupted and rerun.

If `output_dir` is omitted, a registered job starts from scratch in a new directory under `spark.checkpoint.dir`.
"""

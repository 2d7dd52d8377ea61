"""Workload analyses that go beyond a single aggregate report.

Each provides a DataFrame transformation and a wrapper that reads its inputs given a SparkSession and a data directory.
"""

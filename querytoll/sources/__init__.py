"""Readers for the monitoring feeds and writers for job output."""

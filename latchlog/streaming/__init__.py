"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame from any source and returns the running
query. A companion function takes a SparkSession and a data directory, replays the recorded
traffic through the job and returns the job's output.
"""

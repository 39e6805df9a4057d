"""Batch reports. Each function takes a SparkSession and the directory of input tables."""

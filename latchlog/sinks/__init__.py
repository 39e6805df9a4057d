"""Sinks for files, logs, Kafka topics and Kinesis streams."""

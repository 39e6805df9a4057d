"""Readers for tables, record streams, Kafka topics, SQL databases and catalogs."""

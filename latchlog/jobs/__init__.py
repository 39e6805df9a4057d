"""Batch jobs that write or maintain tables, archives and outbound streams."""

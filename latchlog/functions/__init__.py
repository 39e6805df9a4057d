"""Spark SQL expression builders for batch and streaming DataFrames.

The builders take and return SQL strings, so a long expression reaches the JVM in a single Py4J
call. Column objects would need several calls per operator.
"""

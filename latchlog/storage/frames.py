"""Helpers for creating empty or small metadata DataFrames and writing DataFrames as Parquet."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latchlog.session import PARQUET_TIMESTAMP_SETTINGS, overridden


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    column_values = [list(column) for column in zip(*rows, strict=True)]
    return spark.createDataFrame(
        pa.table(column_values, names=struct_type.names), struct_type
    )


def write_parquet(
    df: DataFrame, location: str, *partition_by: str, **options: int
) -> None:
    """Write a DataFrame as Parquet. The target directory must not already exist."""
    with overridden(df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
        df.write.options(**options).partitionBy(*partition_by).parquet(location)


def write_table(df: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write with ``write_parquet`` and return a DataFrame that reads the written files."""
    write_parquet(df, location, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)

"""Shared helpers for corpus operators: reading tables, sizing tasks and running Arrow UDFs."""

import io
import zipfile
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

import latchlog
from latchlog.llm.arrays import release_memory
from latchlog.llm.words import iter_batch_slices
from latchlog.session import configure, overridden
from latchlog.storage.workspace import Workspace, materialize, shared_directory

BATCH_BYTES = 8 << 20
MOST_BROADCAST_KEYS = 1_000_000

# Intermediate corpus results are large, so compress them well and clean up shuffle files eagerly.
_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_SMALL_BYTES_PER_CORE = 4 << 20

_contexts_with_library = WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Cap the Arrow batch size in bytes and ship the library to the executors."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    if spark.sparkContext not in _contexts_with_library:
        workspace = Workspace(spark, shared_directory(spark), "latchlog-code")
        workspace.write_bytes(f"{workspace.name}.zip", _zip_library())
        spark.sparkContext.addPyFile(workspace.path(f"{workspace.name}.zip"))
        _contexts_with_library.add(spark.sparkContext)
    return spark


def _zip_library() -> bytes:
    package_dir = Path(latchlog.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    return buffer.getvalue()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage, so it runs once and survives executor loss."""
    with overridden(rows.sparkSession, _LOW_DISK_SETTINGS):
        return materialize(rows)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small single-file table across cores, as one task reads a whole row group."""
    parallelism = prepare_session(rows.sparkSession).sparkContext.defaultParallelism
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        estimated_bytes > parallelism * _SMALL_BYTES_PER_CORE
        or len(rows.inputFiles()) != 1
    ):
        return rows
    return rows.repartition(parallelism)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if its row count is small enough.

    Broadcasting avoids shuffling the text. Larger inputs fall back to a regular shuffle join.
    """
    return broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys


def num_partitions_for(amount: int, target_size: int) -> int:
    """Return the number of partitions needed for about ``target_size`` each, at least one."""
    return max(1, -(-amount // target_size))


def text_column(name: str = "text") -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias("text")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including one terminator byte per document."""
    return docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0


def group_into_blocks(docs: DataFrame, blocks: int) -> GroupedData:
    """Group (block, doc_id, text_hash, text, copies) rows into blocks of roughly equal size.

    Blocks are assigned by content hash, so lookups emitted for a block in one pass can be joined
    back to it in a later pass or a retry. Rows are deduplicated, with their count in ``copies``.
    """
    df = docs.select(col("doc_id").cast("long"), text_column())
    df = df.withColumn("text_hash", xxhash64("text"))
    df = df.withColumn("block", pmod(xxhash64("doc_id", "text_hash"), lit(blocks)))
    grouped = df.repartition("block").groupBy("block", "doc_id", "text_hash")
    return grouped.agg(first("text").alias("text"), count("*").alias("copies")).groupBy(
        "block"
    )


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_except(
    rows: DataFrame, excluded: Iterable[str], inside: str = ""
) -> list[Column]:
    """Return the columns of ``rows`` not in ``excluded``, optionally from the struct ``inside``."""
    excluded_lower = {name.lower() for name in excluded}
    prefix = f"{inside}." if inside else ""
    return [
        col(prefix + quoted(name))
        for name in rows.columns
        if name.lower() not in excluded_lower
    ]


def build_output_schema(**fields: str | pa.DataType) -> StructType:
    """Build a task's output schema from Arrow types. Unlike DDL, this needs no SparkSession."""
    return from_arrow_schema(pa.schema(fields))


def to_arrow_table(columns: Sequence, fields: StructType) -> pa.Table:
    return pa.table(list(columns), schema=to_arrow_schema(fields))


def add_text_features(
    docs: DataFrame,
    fields: str,
    feature_fn: Callable[[pa.Array], Sequence],
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add columns computed by ``feature_fn`` over batches of about ``batch_bytes`` of whole texts.

    Only the text column is sent to Python, with nulls as empty strings. Existing columns with
    the same names are replaced.
    """
    schema = StructType.fromDDL(fields)

    @arrow_udf(schema)
    def compute_features(texts: pa.Array) -> pa.Array:
        tables = [
            to_arrow_table(feature_fn(texts[batch]), schema)
            for batch in iter_batch_slices(texts, batch_bytes)
        ]
        release_memory()
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # Wrap the UDF in a generator so filter pushdown on the new columns can't evaluate it twice.
    feature_columns = inline(array(compute_features(text_column())))
    return spread(docs).select(*columns_except(docs, schema.names), feature_columns)

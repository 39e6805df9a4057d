"""Kafka streaming source. Requires the spark-sql-kafka package on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latchlog.session import configure
from latchlog.sources.folders import EARLIEST, validate_start_position


@dataclass(frozen=True)
class BrokerConfig:
    """Connection settings for a Kafka cluster.

    ``security`` is the client's security.protocol, such as SSL. ``client_settings`` holds extra
    client properties, such as ssl.truststore.location, and is excluded from the repr.
    """

    servers: str
    security: str = "PLAINTEXT"
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        settings = {
            "bootstrap.servers": self.servers,
            "security.protocol": self.security,
        }
        settings.update(self.client_settings)
        return {f"kafka.{key}": value for key, value in settings.items()}


def consumer_options(
    brokers: BrokerConfig,
    topics: Sequence[str],
    start: str = EARLIEST,
    group_id: str | None = None,
    max_batch_messages: int | None = None,
) -> dict[str, str]:
    """Build the Kafka reader options. ``start`` applies only if the checkpoint has no offsets."""
    if not topics:
        raise ValueError("name at least one topic")
    options = {**brokers.options(), "subscribe": ",".join(topics)}
    options["startingOffsets"] = validate_start_position(start)
    if group_id:
        options["kafka.group.id"] = group_id
    if max_batch_messages:
        options["maxOffsetsPerTrigger"] = str(max_batch_messages)
    return options


def as_topic_messages(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the ``topic_messages`` schema."""
    return kafka_df.select(
        col("offset").alias("offset_no"),
        "topic",
        col("partition").alias("partition_no"),
        col("timestamp").alias("produced_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def stream_topics(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Subscribe to Kafka topics with the options from ``consumer_options``."""
    return as_topic_messages(
        configure(spark).readStream.format("kafka").options(**options).load()
    )

"""Sinks that publish (topic, key, value) rows to Kafka or a file-backed substitute."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.sinks.files import TableSink
from latchlog.sources.kafka import BrokerConfig
from latchlog.storage.folder import Folder
from latchlog.storage.loads import LoadId

MESSAGE_SCHEMA = "topic string, key binary, value binary"


def file_topic_sink(spark: SparkSession, location: str) -> TableSink:
    """Return a file-backed substitute for Kafka that stores each message exactly once."""
    return TableSink(spark, location, MESSAGE_SCHEMA)


def producer_options(brokers: BrokerConfig) -> dict[str, str]:
    return {
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        **brokers.options(),
    }


class KafkaSink:
    """Publishes each load to Kafka and writes a commit marker to ``ledger`` to avoid resending it.

    Delivery is at least once: Spark's connector is not transactional, so a failure partway
    through a load can produce duplicates, which consumers must deduplicate by content.
    """

    def __init__(self, spark: SparkSession, brokers: BrokerConfig, ledger: str):
        self.brokers = brokers
        self.ledger = Folder(spark, ledger)

    def write(self, rows: DataFrame, load_id: LoadId) -> None:
        commit_marker = f"{load_id.writer}/{load_id.number}.json"
        if not self.ledger.exists(commit_marker):
            rows.write.format("kafka").options(**producer_options(self.brokers)).save()
            self.ledger.write_note(commit_marker, "delivered")

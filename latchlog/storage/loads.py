"""Load identifiers and the sink protocol for idempotent writes."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class LoadId(NamedTuple):
    """Idempotency key that identifies a load so that a replay can be detected.

    A stream is a single writer with increasing batch numbers. A one-off load is its own writer.
    """

    writer: str
    number: int = 0


class Sink(Protocol):
    """A destination that a load's rows are written to."""

    def write(self, rows: DataFrame, load_id: LoadId) -> None: ...

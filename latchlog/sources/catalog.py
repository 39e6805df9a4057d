"""A catalog inventory that verifies each table is readable and reports any failures."""

import logging
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from latchlog.functions.sql import to_aliased_columns
from latchlog.storage.frames import create_small_df
from latchlog.storage.tables import new_edition

log = logging.getLogger(__name__)

MISSING = "N/A"
DATABASE_SCHEMA = "database_name string, status string, location string, description string, catalog_id string"
INVENTORY_SCHEMA = (
    "requested string, table_name string, database_name string, status string, ordinal int,"
    " table_total int, row_count bigint, table_type string, table_location string"
)
_NOT_FOUND = re.compile(
    r"SCHEMA_NOT_FOUND|NoSuch(Database|Namespace|Object)|EntityNotFound"
)
_DENIED = re.compile(
    r"AccessDenied|AccessControl|(access|permission) denied|not authorized", re.I
)
_MAX_CONCURRENT_TABLES = 8


class Request(NamedTuple):
    """A database to inventory, with an optional fallback if its tables can't be listed."""

    database: str
    fallback: str | None = None


class InventoryEntry(NamedTuple):
    table_name: str = MISSING
    database_name: str = MISSING
    status: str = "ok"
    ordinal: int = 0
    table_total: int = 0
    row_count: int = 0
    table_type: str = MISSING
    table_location: str = MISSING


def classify_error(exc: Exception) -> str:
    """Log the exception and classify it as 'denied', 'not_found' or 'error'."""
    message = f"{type(exc).__name__}: {exc}"
    log.warning("catalog probe failed: %s", message.partition("\n")[0])
    if _DENIED.search(message):
        return "denied"
    return "not_found" if _NOT_FOUND.search(message) else "error"


class CatalogInventory:
    """Inspects a catalog, defaulting to the session's current one.

    The goal is to find failures, so errors are recorded as a status instead of being raised.
    """

    def __init__(self, spark: SparkSession, catalog: str | None = None):
        self.spark = spark
        self.catalog = catalog or spark.catalog.currentCatalog()

    def databases(self) -> DataFrame:
        """Return every database with its location and description, where available."""
        try:
            rows = [
                self._describe(_unquote_identifier(name))
                for (name,) in self._ask("SHOW NAMESPACES IN")
            ]
        except Exception as exc:
            rows = [(MISSING, classify_error(exc), MISSING, MISSING, self.catalog)]
        return create_small_df(self.spark, rows, DATABASE_SCHEMA)

    def tables(self, requests: Sequence[Request]) -> DataFrame:
        """Return one row per request and table, or one status row if a request finds no tables."""
        cached_probe = cache(self._probe)
        rows = []
        for database, fallback in requests:
            entries = cached_probe(database)
            if fallback and entries[0].database_name == MISSING:
                entries = cached_probe(fallback)
            rows += [(database, *entry) for entry in entries]
        return create_small_df(self.spark, rows, INVENTORY_SCHEMA)

    def write_report(self, requests: Sequence[Request], report_path: str) -> DataFrame:
        """Publish a JSON lines snapshot of ``databases`` and ``tables``; return the latter."""
        tables_df = self.tables(requests)
        with new_edition(self.spark, report_path) as folder:
            self.databases().coalesce(1).write.json(folder.path("databases"))
            tables_df.coalesce(1).write.json(folder.path("tables"))
        return tables_df

    def _describe(self, database: str) -> tuple:
        try:
            metadata, status = dict(self._ask("DESCRIBE NAMESPACE", database)), "ok"
        except Exception as exc:
            metadata, status = {}, classify_error(exc)
        location, description = (
            metadata.get(key) or MISSING for key in ("Location", "Comment")
        )
        return database, status, location, description, self.catalog

    def _probe(self, database: str) -> list[InventoryEntry]:
        try:
            table_rows = self._ask("SHOW TABLES IN", database)
        except Exception as exc:
            return [InventoryEntry(status=classify_error(exc))]
        table_names = sorted(row.tableName for row in table_rows if not row.isTemporary)
        if not table_names:
            return [InventoryEntry(database_name=database, status="empty")]
        entries = [
            InventoryEntry(
                name, database, ordinal=ordinal, table_total=len(table_names)
            )
            for ordinal, name in enumerate(table_names, 1)
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
            return list(pool.map(self._read_table, entries))

    def _read_table(self, entry: InventoryEntry) -> InventoryEntry:
        table = (entry.database_name, entry.table_name)
        try:
            metadata = {
                row[0]: row[1] for row in self._ask("DESCRIBE TABLE EXTENDED", *table)
            }
            entry = entry._replace(
                table_type=metadata.get("Type") or MISSING,
                table_location=metadata.get("Location") or MISSING,
            )
            # Force a full scan: count() uses file footers and doesn't prove the data is readable.
            observation = Observation()
            df = self.spark.table(self._name(*table)).observe(
                observation, *to_aliased_columns(rows="count(*)")
            )
            df.write.format("noop").mode("append").save()
            return entry._replace(row_count=observation.get["rows"])
        except Exception as exc:
            return entry._replace(status=classify_error(exc))

    def _name(self, *parts: str) -> str:
        return ".".join(
            "`" + part.replace("`", "``") + "`" for part in (self.catalog, *parts)
        )

    def _ask(self, statement: str, *parts: str) -> list[Row]:
        return self.spark.sql(f"{statement} {self._name(*parts)}").collect()


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace("``", "`") if name.startswith("`") else name

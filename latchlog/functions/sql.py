"""Helpers that convert SQL strings to Columns and Python values to SQL literals."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased Columns for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-Column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def expand_template(template: str, names: Iterable[str]) -> dict[str, str]:
    """Format a template such as ``sum({})`` with each name, returning a dict keyed by name."""
    return {name: template.format(name) for name in names}


def literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Escape ${...} because Spark applies variable substitution even inside string literals.
    return "'" + escaped.replace("${", "$\\{") + "'"


def literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def struct(fields: Mapping[str, str]) -> str:
    pairs = (f"{literal(name)}, {sql}" for name, sql in fields.items())
    return f"named_struct({', '.join(pairs)})"

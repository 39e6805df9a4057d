"""Readable reference implementations in DuckDB SQL, used by the tests to validate results.

Each ``.sql`` file is stored next to the function it describes and is named after it. A ``{name}``
placeholder expands to the shared subquery in ``operators/<name>.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "operators"


def expand_subqueries(statement: str) -> str:
    """Replace the placeholders in a statement with the shared subqueries."""
    subqueries = {
        file.stem: f"({file.read_text('utf-8')})"
        for file in _SHARED_SQL_DIR.glob("*.sql")
    }
    return statement.format_map(subqueries)


def load_statements() -> dict[str, str]:
    """Load the available reference SQL for reports and jobs, keyed by function name."""
    files = sorted(
        file for file in _PACKAGE_DIR.rglob("*.sql") if file.parent != _SHARED_SQL_DIR
    )
    return {file.stem: expand_subqueries(file.read_text("utf-8")) for file in files}

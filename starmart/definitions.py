"""Reference SQL implementations of the queries.

Each package has a `sql/<query>.sql` file for every query that can be expressed in SQL. They run on
DuckDB against views named `src_<table>` and favor simplicity over scalability.
The tests compare the Spark jobs' output against their results.
"""

from __future__ import annotations

from pathlib import Path

from starmart.registry import QUERY_PACKAGES

PACKAGE_DIR = Path(__file__).parent


def with_common_tables(query: str) -> str:
    """Build a complete SQL statement from `query` and the shared tables defined in `common_tables.sql`."""
    return f"{(PACKAGE_DIR / 'common_tables.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def load_sql_definitions(root: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load the `.sql` files of the warehouse query packages under `root` as complete statements, keyed by name."""
    paths = sorted(
        path for package in QUERY_PACKAGES for path in root.glob(f"{package}/sql/*.sql")
    )
    return {
        path.stem: with_common_tables(path.read_text(encoding="utf-8"))
        for path in paths
    }

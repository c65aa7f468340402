"""Load the DuckDB SQL reference implementations that tests compare job results against.

Each ``.sql`` file alongside the jobs contains one SELECT over the raw tables. A ``-- uses:`` line lists
its dependencies: the other files that it references as tables.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIRS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)


def load_sql(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies prepended as CTEs."""
    sql_files = {
        path.stem: path
        for sql_dir in (*SQL_DIRS, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, query)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

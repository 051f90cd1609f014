"""Reference SQL that defines each job's expected output, for validating the jobs on small data with DuckDB.

Each `sql/<name>.sql` file holds one query. A line `-- uses: a, b as c` declares other files that it reads
as tables, optionally under an alias.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of the SQL files in the library and in `extra_dirs`, keyed by name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Return the query in `<name>.sql` as a single statement, with its dependencies prepended as CTEs."""
    files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.strip().partition(" as ")
        sql = files[source].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency)
        ctes.setdefault(alias or source, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

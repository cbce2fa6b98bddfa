"""Reference DuckDB SQL for validating query results on small datasets.

The statements favor clear correctness over performance and expect one view per table.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def expected_sql(query_name: str) -> str:
    """Return the reference SQL for a query."""
    return with_shared_definitions(
        (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    shared_ctes = _load_shared_definitions()
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_FOLDER.iterdir()
        if path.is_file()
    )


def _load_shared_definitions() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in (_SQL_FOLDER / "shared").iterdir()
    }

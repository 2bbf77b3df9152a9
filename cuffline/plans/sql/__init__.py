"""Reference DuckDB SQL queries over the stored tables, used to validate the plans' results.

Each file contains one query. An optional first line, `-- uses: a, b AS c`, includes other files as
common table expressions (CTEs).
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return (resources.files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Return the named query with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    query = _load(name, ctes)
    definitions = [f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()]
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _load(name: str, ctes: dict[str, str]) -> str:
    sql = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_DIRECTIVE):
        return sql
    for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
        source, _, alias = dependency.strip().partition(" AS ")
        ctes[alias or source] = _load(source, ctes)
    return body

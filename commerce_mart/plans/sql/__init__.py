"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour clarity over speed, and the tests compare each job with its reference query. A
first line of `-- uses: a, b` makes a.sql and b.sql available as CTEs with those names.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load `<name>.sql` as a self-contained query."""
    return expand(_source(name))


def expand(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes = [
        f"{name} AS (\n{_source(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def _source(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    first_line = sql.partition("\n")[0]
    if not first_line.startswith(_USES_DIRECTIVE):
        return []
    direct_deps = [
        name.strip() for name in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_source(name)), name)
    ]

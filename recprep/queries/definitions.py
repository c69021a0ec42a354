"""Reference implementations of the queries in DuckDB SQL, to independently check the Spark code."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_CTES_FILE = "_terms.sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name != _SHARED_CTES_FILE
    )


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs, such as ``likes`` and ``dense``, to a SELECT statement."""
    return f"{(_SQL_DIR / _SHARED_CTES_FILE).read_text('utf-8')}SELECT * FROM (\n{select_sql})"


def load_query_sql(query_name: str) -> str:
    """Load a query's SQL, which expects views named after the input tables."""
    return with_shared_ctes((_SQL_DIR / f"{query_name}.sql").read_text("utf-8"))

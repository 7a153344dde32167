"""Reference DuckDB SQL defining the expected result of each built-in query.

The statements favour readability over performance, and the tests compare the Spark output against
them. Input tables are referenced by name. A ``$name`` placeholder expands to the shared CTEs in
``_name.sql``.
"""

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its shared CTE placeholders."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    shared_ctes = {
        key: load_sql(f"_{key}").strip() for key in template.get_identifiers()
    }
    return template.safe_substitute(shared_ctes)


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()

"""DuckDB reference SQL that the tests use to validate query results.

`<name>.sql` corresponds to the query of that name. A `{{name}}` placeholder expands to another
statement, or a shared fragment in `parts`, as a subquery. The statements are written to be easy to
verify on small data and are not meant to scale.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def statement(name: str) -> str:
    """Return the SQL for a query with all placeholders expanded."""
    folder = _SQL_FOLDER if name in list_sql_queries() else _SQL_FOLDER / "parts"
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))

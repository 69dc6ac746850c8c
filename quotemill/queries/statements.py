"""Reference DuckDB SQL defining the expected query results, over views named after the snapshot's tables.

The statements in `sql/` are written for clarity on one machine and share no code with the Spark jobs; the tests
compare the two. A `{{name}}` placeholder expands to the named statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )

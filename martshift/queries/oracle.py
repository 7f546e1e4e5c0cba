"""Reference implementations of the queries in DuckDB SQL, used as the test oracle.

Each file in ``sql`` contains one ``SELECT`` over the feed tables. Comments of the form ``-- uses: a, b`` declare its
dependencies on other files.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL file and its dependencies as a self-contained statement."""
    return compose_with_ctes(f"-- uses: {name}\nSELECT * FROM {name}")


def compose_with_ctes(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, query: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", query, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(
                        dependency,
                        (_SQL_FOLDER / f"{dependency}.sql").read_text(encoding="utf-8"),
                    )
        ctes[name] = f"{name} AS (\n{query.strip()}\n)"

    add_cte("result", sql)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"

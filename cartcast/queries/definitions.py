"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each file in ``sql/`` defines one result and is written for clarity, not scalability. The tests
compare the Spark queries against these definitions. A definition may reference another by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def definition(name: str) -> str:
    """Build a self-contained SQL statement that computes ``name`` from the dataset's tables."""
    definition_names = set(list_definition_names())
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in definition_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"

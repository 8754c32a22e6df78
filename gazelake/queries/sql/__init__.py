"""Reference implementations of the queries in plain DuckDB SQL, over views named after the study's tables.

The statements are not designed to scale. They define the expected results that the Spark jobs are tested against.
Each file declares its dependencies on other files in a ``-- builds on: a, b`` line.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all SQL statements, including intermediate steps that have no corresponding query."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str, **overrides: str) -> str:
    """Build a self-contained SQL statement with all its dependencies inlined as common table expressions (CTEs).

    ``overrides`` maps a CTE name to a replacement query, which can select from the unmodified CTE as ``original``.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- builds on: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            (
                f"WITH original AS (\n{sql})\n{overrides[cte_name]}"
                if cte_name in overrides
                else sql
            ),
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

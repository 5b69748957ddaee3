"""Reference implementations of the jobs in plain DuckDB SQL, over the same tables.

The statements live in `sql/` folders next to the jobs and are named after them. They are written
to be obviously correct on small data rather than to scale, and the tests compare job output
against them. A `-- uses: a, b` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definition_names() -> set[str]:
    return set(_load_statements())


def _resolve_dependency_order(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    dependencies = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependency_order(dep)
                ),
                name,
            ]
        )
    )


def get_definition(name: str) -> str:
    """Return the named statement as a complete query, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

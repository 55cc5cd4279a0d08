"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark results.

A ``.sql`` file reads the input tables by name. It may also reference the result of another file as
``{{that_file}}``. The SQL favours obvious correctness over performance, so it joins and sorts freely.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
_SQL_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_expected_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _FILES


def expected_sql(name: str) -> str:
    """Build the reference SQL statement for a query, with each dependency included as a CTE."""
    ctes: dict[str, str] = {}

    def register_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            template = _FILES[cte_name].read_text(encoding="utf-8")
            ctes[cte_name] = _SQL_REFERENCE_PATTERN.sub(
                lambda match: register_cte(match[1]), template
            )
        return cte_name

    register_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

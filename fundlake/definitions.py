"""Reference SQL definitions of the query results.

In each package, `sql/<name>.sql` defines an expected result in DuckDB SQL, written for simplicity rather than
scale. The tests compare the Spark jobs against these definitions. A `-- uses: a, b` directive declares
dependencies on other definitions, which the file can then query as tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_definition_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build a single SQL statement over the raw feeds, with the named definition and its dependencies as CTEs."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    paths = {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"

"""Reference SQL definitions for validating Spark job results with DuckDB.

Each package's `sql/` directory holds the simplest SQL equivalent of each of its queries, not
optimized for scale. A definition references input tables by name and declares dependencies on
other definitions in a leading `-- uses:` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_definitions() -> dict[str, Path]:
    """Return a mapping of definition names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a self-contained query for the definition `name`, inlining its dependencies as CTEs."""
    paths = list_definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"

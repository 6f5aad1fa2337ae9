"""Reference SQL for validating Spark query results against a second engine.

Each statement is a DuckDB query in the `sql` folder next to the query's module. A
`-- uses: a, b` directive includes the statements `a` and `b` as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Load the SQL statement `name`, including its dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if uses_match is None:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{load_equivalent_sql(cte_name)})"
        for cte_name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"

"""Load the SQL statements that define the plans' expected results.

In addition to tables, a statement can reference any shared CTE defined in ``shared/<name>.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def load_all_statements() -> dict[str, str]:
    """Return the full SQL statement of every plan that has one, keyed by plan name."""
    paths = sorted(
        path for path in _SQL_DIR.glob("*/*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: complete(path.read_text("utf-8")) for path in paths}


def complete(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    shared_ctes = {
        path.stem: path.read_text("utf-8") for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in _resolve_dependencies(statement, shared_ctes)
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement})"
        if definitions
        else statement
    )


def _resolve_dependencies(statement: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the names of the statement's transitive CTE dependencies in topological order."""
    dependencies = []
    for token in dict.fromkeys(re.findall(r"--.*|\w+", statement)):
        if token in shared_ctes:
            dependencies += [
                *_resolve_dependencies(shared_ctes[token], shared_ctes),
                token,
            ]
    return list(dict.fromkeys(dependencies))

"""Reference SQL that specifies each job's output, used as documentation and in tests.

Each package keeps its statements in a ``sql`` folder. They use the DuckDB dialect, query views
named after the ledger tables and hard-code the default settings. A ``{name}`` placeholder
references the statement with that name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_statement_names() -> set[str]:
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Return the SQL of the named statement with all references expanded."""
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return expand_statement_refs(path.read_text(encoding="utf-8"))
    raise KeyError(f"there is no SQL statement named {name}")


def expand_statement_refs(sql: str) -> str:
    """Replace every ``{name}`` with that statement as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )

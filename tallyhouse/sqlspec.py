"""Reference SQL statements for the job outputs, in DuckDB's dialect.

Each package keeps them in its `sql` folder. They favour obvious correctness over performance, serve
as readable specifications, and give the expected results for tests of the Spark jobs. In a statement,
`{name}` includes the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _sql_files()


def load_statement(name: str) -> str:
    """Load a statement as a self-contained query over views named after the tables of a data folder."""
    return expand_includes(_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `{name}` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])}\n)", sql)
